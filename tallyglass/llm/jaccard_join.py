"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li et al., 2021).

Similar documents are assigned to groups of bounded size, and each group stores the union of its
members' tokens. A query's overlap with the union is an upper bound on its overlap with any member,
so members are only compared with queries that sufficiently overlap the union.

Candidate groups are found by prefix filtering: the matrix is probed only with each document's
rarest tokens. The prefix length is the number of tokens a match may lack, plus a tenth. Matching
documents share that tenth within their prefixes (Wang et al., 2012). Most documents share less
than that with the whole corpus and are pruned early, and common passages never enter a join.

Tokens are 64-bit hashes of the shingles.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from tallyglass.llm.arrays import to_list_array
from tallyglass.llm.components import connected_components
from tallyglass.llm.similarity import Threshold
from tallyglass.llm.tables import (
    annotate,
    select_docs_with_id,
    keeps_only_its_result,
    skew_aware_join,
    store,
)
from tallyglass.llm.tasks import (
    Columns,
    count_by_index,
    apply_text_udf,
    with_struct_fields,
)
from tallyglass.llm.token_groups import LINK_COLUMNS, Group, link_groups
from tallyglass.llm.words import shingle_sets
from tallyglass.operators.ordering import top_n_per_group, add_prefix_sums
from tallyglass.settings import applied

_SKETCH_BITS = 22

# A group is a candidate only if it contains this many of a query's rarest shared tokens.
_MIN_HITS = 4

# A document with more tokens than this counts as several members towards the group size.
_TOKENS_PER_MEMBER = 512


@keeps_only_its_result
def similarity_classes(
    docs: DataFrame,
    min_jaccard: float = 0.8,
    shingle_words: int = 5,
    group_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id, n_shingles, component_id, n_links` per document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `min_jaccard`. `n_links` is the number of directly linked documents, and `component_id` is the
    smallest id in the document's connected component, which may be its own.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null or blank texts have no shingles and no links.
    Duplicate rows produce one row, and rows without an id are dropped. If an id has several texts,
    one is chosen deterministically. A group holds up to `group_size` documents, or fewer if they
    are long; this does not affect the result.
    """
    threshold = Threshold.of(min_jaccard)
    texts = select_docs_with_id(docs)
    summaries = store(
        _summarize_shingle_sets(texts, threshold, shingle_words), "summaries"
    )
    documents, sets = _deduplicate_sets(summaries)

    representatives = sets.drop("copies")
    prefixes = annotate(
        summaries, representatives, "left_semi", on=representatives.columns
    )
    members = _assign_groups(_find_candidate_documents(prefixes), group_size)
    pairs = _find_candidate_group_pairs(members)
    group_keys = pairs.selectExpr("explode(array(left, right)) AS group").distinct()
    groups = _groups(
        texts, members.join(group_keys, "group").join(sets, "doc_id"), shingle_words
    )
    links = _compute_links(pairs, groups, threshold)

    components = connected_components(links.selectExpr("doc_id AS a", "root AS b"))
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked = sets.join(degrees, "doc_id", "left").filter("copies > 1 OR n_links > 0")
    classes = linked.join(components, expr("doc_id = node"), "left").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return skew_aware_join(
        documents, store(classes, "classes"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep rows with the smallest id in each of the `similarity_classes`, and rows with no id."""
    to_drop = (
        similarity_classes(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return annotate(docs, store(to_drop, "surplus"), "left_anti")


def _summarize_shingle_sets(
    texts: DataFrame, threshold: Threshold, shingle_words: int
) -> DataFrame:
    """Compute each row's shingle count, set digest, prefix and minimum prefix overlap."""

    def compute_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return _sketch_buckets(
            np.concatenate(list(shingle_sets(batch["text"], shingle_words)))
        )

    # Token order does not affect the links, so approximate counts suffice to sort common ones last.
    counts = count_by_index(texts.select("text"), compute_buckets, 1 << _SKETCH_BITS)
    log_counts = np.minimum(8 * np.log2(1 + counts - counts.min()), 255).astype(
        np.uint8
    )

    def prefix_extension(size: int) -> int:
        return min(-(-size // 10), threshold.least_of(size))

    def select_prefix(tokens: np.ndarray) -> np.ndarray:
        length = (
            len(tokens)
            - threshold.least_of(len(tokens))
            + prefix_extension(len(tokens))
        )
        return tokens[
            np.argsort(log_counts[_sketch_buckets(tokens)], kind="stable")[:length]
        ]

    def summarize_batch(batch: pa.Array) -> Columns:
        sets = list(shingle_sets(batch, shingle_words))
        return {
            "n_shingles": [len(tokens) for tokens in sets],
            "digest": [_digest(tokens) for tokens in sets],
            "prefix": to_list_array(
                [select_prefix(tokens) for tokens in sets], np.int64
            ),
            "min_shared": [
                prefix_extension(threshold.least_of(len(tokens))) for tokens in sets
            ],
        }

    schema = "n_shingles long, digest binary, prefix array<long>, min_shared int"
    return with_struct_fields(texts, apply_text_udf(summarize_batch, schema)).drop(
        "text"
    )


def _deduplicate_sets(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one set per document, and each non-empty set with its smallest id and `copies`."""
    by_doc = summaries.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "digest")).alias("set")
    )
    documents = store(by_doc.select("doc_id", "set.*"), "documents")
    by_digest = documents.filter("n_shingles > 0").groupBy("digest")
    sets = by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    return documents, store(sets, "sets")


def _find_candidate_documents(prefixes: DataFrame) -> DataFrame:
    """Return documents that may have a match, with their `shared` prefix tokens, rarest first."""
    postings = prefixes.select("doc_id", explode("prefix").alias("token"))
    token_counts = postings.groupBy("token").agg(count("*").alias("holders"))
    # Both sides are materialised, which lets Spark split join partitions skewed by a common token.
    joined = postings.join(
        store(token_counts.filter("holders > 1"), "shared-tokens"), "token"
    )
    shared = array_distinct(
        sort_array(collect_list(struct("holders", "token")))["token"]
    )
    by_doc = joined.groupBy("doc_id").agg(shared.alias("shared"))
    min_overlaps = prefixes.select("doc_id", "n_shingles", "min_shared").distinct()
    return store(
        by_doc.join(min_overlaps, "doc_id").filter("size(shared) >= min_shared"),
        "sharing",
    )


def _assign_groups(candidates: DataFrame, group_size: int) -> DataFrame:
    """Add a `group` column: key near-duplicates by their most common token, then split by size."""
    keyed = candidates.withColumn("anchor", element_at("shared", -1))
    weight = greatest("n_shingles", lit(_TOKENS_PER_MEMBER))
    with_offsets = add_prefix_sums(
        keyed, ["anchor", "n_shingles", "doc_id"], {"offset": weight}
    )
    part = expr(f"offset div {group_size * _TOKENS_PER_MEMBER} AS part")
    return store(with_offsets.withColumn("group", struct("anchor", part)), "members")


def _find_candidate_group_pairs(members: DataFrame) -> DataFrame:
    """Materialise the group pairs (`left <= right`) that contain enough of each other's tokens."""
    postings = members.select(
        explode("shared").alias("token"), col("group").alias("asked")
    )
    matrix = postings.groupBy("token", "asked").agg(count("*").alias("holders"))
    # A match lacks at most `size - min_shared` shared tokens, so it has `min_hits` of the rarest.
    min_hits = least("min_shared", lit(_MIN_HITS))
    rarest = F.slice("shared", 1, F.size("shared") - col("min_shared") + min_hits)
    probes = members.select(
        explode(rarest).alias("token"), "group", min_hits.alias("hits")
    )
    directed = (
        probes.groupBy("token", "group")
        .agg(F.min("hits").alias("hits"))
        .join(matrix, "token")
        .filter("group != asked OR holders > 1")
        .groupBy("group", "asked")
        .agg((count("*") >= F.min("hits")).alias("enough"))
    )
    pair_key = least("group", "asked").alias("left"), greatest("group", "asked").alias(
        "right"
    )
    mutual = (
        directed.filter("enough")
        .groupBy(*pair_key)
        .count()
        .filter("count = 2 OR left = right")
    )
    return store(mutual.drop("count"), "group-pairs")


def _groups(texts: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """Materialise one row per group, with its `members` and the `union` of their tokens."""

    def tokenize_batch(batch: pa.Array) -> Columns:
        sets = list(shingle_sets(batch, shingle_words))
        return {
            "tokens": to_list_array(sets, np.int64),
            "found": list(map(_digest, sets)),
        }

    assignments = store(members.select("doc_id", "group", "digest", "copies"), "wanted")
    token_struct = apply_text_udf(tokenize_batch, "tokens array<long>, found binary")
    tokenized = with_struct_fields(
        annotate(texts, assignments, "inner"), token_struct
    ).filter("found = digest")
    partitioned = tokenized.select("group", "doc_id", "copies", "tokens").repartition(
        "group"
    )
    deduplicated = top_n_per_group(
        partitioned, ["group", "doc_id"], ["copies"], 1, "repeat"
    )
    member_list = collect_list(struct("doc_id", "copies", "tokens")).alias("members")
    union = sort_array(array_distinct(flatten("members.tokens"))).alias("union")
    grouped = deduplicated.groupBy("group").agg(member_list)
    return store(
        grouped.select("group", struct("members", union).alias("content")), "groups"
    )


def _compute_links(
    pairs: DataFrame, groups: DataFrame, threshold: Threshold
) -> DataFrame:
    """For each group pair, materialise one row per linked document rather than one per link."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for left, right in zip(
                batch["left_content"], batch["right_content"], strict=True
            ):
                queries = Group.from_arrow(left)
                targets = Group.from_arrow(right) if right.is_valid else queries
                results.append(link_groups(queries, targets, threshold))
            yield pa.record_batch(list(np.concatenate(results, axis=1)), LINK_COLUMNS)

    def alias_groups(side: str) -> DataFrame:
        return groups.toDF(side, f"{side}_content")

    cross_pairs = pairs.filter("left != right").join(alias_groups("right"), "right")
    # Leave the right side null for a group compared with itself, so its content is sent only once.
    all_pairs = cross_pairs.unionByName(
        pairs.filter("left = right"), allowMissingColumns=True
    )
    contents = all_pairs.join(alias_groups("left"), "left").select(
        "left_content", "right_content"
    )
    links = contents.mapInArrow(
        compare_groups, ", ".join(f"{name} long" for name in LINK_COLUMNS)
    )
    # A group can be megabytes in size, so avoid the default reader batches of thousands of rows.
    with applied(
        groups.sparkSession, {"spark.sql.parquet.columnarReaderBatchSize": "32"}
    ):
        return store(links, "links")


def _sketch_buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (64 - _SKETCH_BITS)).view(np.int64)


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.sha256(tokens).digest()[:16]
