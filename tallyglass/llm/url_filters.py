"""Filter captured URLs using the block and allow entries that were in effect at fetch time.

A list is a changelog of entries `(pattern, action, listed_at[, expires_at])`. A pattern is a
domain, which also matches its subdomains, with an optional path, which matches everything below it:
`example.com` or `example.com/forum`. The action is `block`, `allow` or `remove`.

For the point-in-time join, entries become validity intervals, bucketed by pattern and by the time
period in which they start or end. A capture looks up the latest period, at or before its own, in
which a pattern changed, and joins only the intervals in that bucket. This keeps a frequently
captured host or frequently updated pattern from skewing one task, and avoids their cross product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
)

from tallyglass.functions.basics import bind, named
from tallyglass.llm.tables import skew_aware_join, store

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_SCHEME_PATTERN = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
_URL_PATTERN = (
    rf"^\s*(?:{_SCHEME_PATTERN})?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)

_MICROS_PER_DAY = 86_400 * 10**6
_NO_EXPIRY_MICROS = 2**63 - 1
_CAPTURE_KEY_COLUMN = "capture__key"
_DECISION_COLUMNS = ("blocked", "matched_pattern", "listed_at")


def build_validity_intervals(entries: DataFrame, period_days: int = 30) -> DataFrame:
    """Return each block or allow entry's validity interval: `pattern, action, valid_from, valid_to`.

    An entry is valid from `listed_at` until its expiry or the pattern's next entry (exclusive);
    `valid_to` is null if there is neither. Ties on pattern and timestamp are broken by action
    (`block` > `allow` > `remove`), then by latest expiry. Entries without a host, a timestamp or
    a known action are ignored, and duplicates count once. Patterns are normalised in the output.
    """
    intervals = _build_intervals(entries, period_days).filter(
        "action != 'remove' AND valid_from < valid_to"
    )
    valid_to = nullif("valid_to", lit(_NO_EXPIRY_MICROS))
    return intervals.select(
        "pattern",
        "action",
        timestamp_micros("valid_from").alias("valid_from"),
        timestamp_micros(valid_to).alias("valid_to"),
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, period_days: int = 30
) -> DataFrame:
    """Add `blocked`, `matched_pattern` and `listed_at` to captures `(url, fetched_at, ...)`.

    Among matching entries in effect at `fetched_at`, the longest domain takes precedence, then the
    longest path. Hosts match case-insensitively; paths match case-sensitively on whole segments.
    Scheme, user, port, query and fragment are ignored.

    All rows are preserved, including duplicates. A row with no matching entry, host or timestamp
    is not blocked and has null match columns. Existing columns with the three output names are
    replaced. `period_days` only sets the time bucket size and does not affect the result.
    """
    captures = captures.drop(*_DECISION_COLUMNS)
    capture_key = struct(col("url"), _to_micros(col("fetched_at")).alias("time"))
    keyed = captures.withColumn(_CAPTURE_KEY_COLUMN, capture_key)
    bucketed_intervals = store(
        _bucket_by_period(_build_intervals(entries, period_days), period_days),
        "intervals",
    )
    decisions = store(
        _resolve_block_decisions(
            keyed.select(_CAPTURE_KEY_COLUMN), bucketed_intervals, period_days
        ),
        "verdicts",
    )
    flagged = skew_aware_join(keyed, decisions, [_CAPTURE_KEY_COLUMN], "left")
    return flagged.select(*map(named, captures.columns), *_DECISION_COLUMNS).fillna(
        False, ["blocked"]
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that `flag_blocked_captures` marks as blocked, keeping the input columns."""
    row = struct(*map(named, captures.columns)).alias("row")
    flagged = flag_blocked_captures(captures.select("url", "fetched_at", row), entries)
    return flagged.filter("NOT blocked").select("row.*")


def _build_intervals(entries: DataFrame, period_days: int) -> DataFrame:
    """Return one row per pattern and timestamp, with the next entry's timestamp, in microseconds."""
    expiry = (
        _to_micros(col("expires_at")) if "expires_at" in entries.columns else lit(None)
    )
    actions = array(*map(lit, (REMOVE, ALLOW, BLOCK)))
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    parsed_entries = entries.filter(size(labels) > 0).select(
        _build_pattern(labels, segments).alias("pattern"),
        _to_micros(col("listed_at")).alias("valid_from"),
        array_position(actions, lower(trim("action"))).cast("int").alias("strength"),
        coalesce(expiry, lit(_NO_EXPIRY_MICROS)).alias("expiry"),
    )
    highest_priority = F.max(struct("strength", "expiry"))
    action = element_at(actions, highest_priority["strength"]).alias("action")
    changes = (
        parsed_entries.filter("valid_from IS NOT NULL AND strength > 0")
        .groupBy("pattern", "valid_from")
        .agg(action, highest_priority["expiry"].alias("expiry"))
        .withColumn("period", _period_index(col("valid_from"), period_days))
    )
    # Sort a pattern's history within each period, then across periods using one row per period.
    next_period_change = lead(F.min("valid_from")).over(
        Window.partitionBy("pattern").orderBy("period")
    )
    next_changes = changes.groupBy("pattern", "period").agg(
        next_period_change.alias("sequel")
    )
    period_window = Window.partitionBy("pattern", "period").orderBy("valid_from")
    return (
        changes.join(next_changes, ["pattern", "period"])
        .withColumn(
            "replaced_at", coalesce(lead("valid_from").over(period_window), "sequel")
        )
        .withColumn("valid_to", least("replaced_at", "expiry"))
    )


def _bucket_by_period(intervals: DataFrame, period_days: int) -> DataFrame:
    """Assign each interval to its start period and to the period of the pattern's next entry."""
    periods = array("period", _period_index(col("replaced_at"), period_days))
    period = explode(array_distinct(array_compact(periods))).alias("period")
    rule_intervals = intervals.filter(col("action") != REMOVE)
    return rule_intervals.select("pattern", period, "action", "valid_from", "valid_to")


def _resolve_block_decisions(
    captures: DataFrame, bucketed_intervals: DataFrame, period_days: int
) -> DataFrame:
    """Return the most specific entry in effect for each distinct capture that has a match."""
    pattern = col("pattern")
    fetch_time = col(_CAPTURE_KEY_COLUMN)["time"]
    depths = size(_host_labels(pattern)), size(_path_segments(pattern))
    max_labels, max_segments = bucketed_intervals.agg(*map(F.max, depths)).first()
    candidates = _candidate_patterns(
        col(_CAPTURE_KEY_COLUMN)["url"], max_labels or 1, max_segments or 0
    )
    probes = captures.select(_CAPTURE_KEY_COLUMN, explode(candidates).alias("pattern"))

    periods = collect_set("period").alias("periods")
    periods_by_pattern = store(
        bucketed_intervals.groupBy("pattern").agg(periods), "calendars"
    )
    eligible_periods = F.filter(
        "periods", lambda period: period <= _period_index(fetch_time, period_days)
    )
    bucketed_probes = skew_aware_join(
        probes, periods_by_pattern, ["pattern"]
    ).withColumn("period", array_max(eligible_periods))
    matches = skew_aware_join(
        bucketed_probes.drop("periods"), bucketed_intervals, ["pattern", "period"]
    )
    active_matches = matches.filter(
        (col("valid_from") <= fetch_time) & (fetch_time < col("valid_to"))
    )

    best_match = F.max(struct(*depths, "pattern", "action", "valid_from"))
    return active_matches.groupBy(_CAPTURE_KEY_COLUMN).agg(
        (best_match["action"] == BLOCK).alias("blocked"),
        best_match["pattern"].alias("matched_pattern"),
        timestamp_micros(best_match["valid_from"]).alias("listed_at"),
    )


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that would match the URL, up to the given host and path depths."""

    def expand_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        segment_counts = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_domain_patterns(num_labels: Column) -> Column:
            domain = F.slice(labels, -num_labels, num_labels)
            return transform(
                segment_counts,
                lambda n: _build_pattern(domain, F.slice(segments, 1, n)),
            )

        return when(
            size(labels) > 0, flatten(transform(label_counts, build_domain_patterns))
        )

    return bind(array(_host_labels(url), _path_segments(url)), expand_patterns)


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_micros(timestamp: Column) -> Column:
    return unix_micros(timestamp.try_cast("timestamp"))


def _period_index(micros: Column, period_days: int) -> Column:
    return call_function("div", micros, lit(period_days * _MICROS_PER_DAY))
