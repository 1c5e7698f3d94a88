"""Group near-duplicate documents using bottom-k MinHash.

1. Exact duplicates are collapsed into one *node*, with a bottom-k sketch of its word shingles (`bottom_k`).
2. An inverted index maps each sketch value to a posting list of nodes. Similar sketches overlap enough that they
   must share one of their rarest values, so only those lists are joined (prefix filtering), and boilerplate and
   common phrases generate no candidates. Lists with the same smallest node are merged into one *candidate group*.
3. Candidate groups are split into blocks of bounded size. Within a block, union-sketch estimates identify candidate
   clusters. Full shingle sets are built only for these, and their links are verified by exact Jaccard similarity.
4. The most central members of a large candidate group are replicated to all its blocks, so a large set of near
   duplicates clusters around one of them in linear time. The remaining members are compared with progressively
   more of the group, until they are linked too or have been compared with every member.
5. The connected components of the links are the duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import null_as_false
from churnforge.llm.bottom_k import min_shared_values, cluster_blocks, sketch_texts
from churnforge.llm.components import connected_components
from churnforge.llm.documents import text_or_empty, with_struct_fields
from churnforge.llm.staging import stage
from churnforge.llm.words import text_udf
from churnforge.operators.joins import Lookup, join_lookup
from churnforge.operators.ordering import get_top_n_rows
from churnforge.operators.selection import unique_column_name
from churnforge.runtime.scratch import checkpoint

# A member with more shingles than this takes up multiple slots in a block.
_SHINGLES_PER_SLOT = 1024
# Number of members of a candidate group that are replicated to all its blocks.
_NUM_REPRESENTATIVES = 8
# Per-pass growth in the number of comparisons for members outside a candidate group's largest cluster.
_FANOUT_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for linking texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words is a single shingle.
    `sketch_size` and `block_members` only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    block_members: int = 400

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketch_size, self.block_members) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the sizes must be positive"
            )
        if not min_shared_values(self.sketch_size, self.ratio):
            raise ValueError(
                "sketches of this size could miss links at this threshold; make them larger"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold is linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


def group_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether that is the row's id).

    Every link is verified against the full sets of 64-bit shingle hashes. The probability of missing a link is about
    `bottom_k.FALSE_NEGATIVE_RATE` at the threshold, and lower above it.

    A null or blank text has no shingles and is never linked. Null ids sort last, so `component_id` is null only if
    the group has no other id. Duplicate rows get the same result. Empty input produces empty output.
    """
    group_col = unique_column_name("group", docs)
    component_id = F.when(F.col("size") > 0, F.col("keeper.doc_id")).otherwise(
        F.col("row.doc_id")
    )
    is_canonical = F.col("row.doc_id").eqNullSafe(component_id)
    group = F.struct(
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
    grouped = (
        _with_digest(docs)
        .join(_build_duplicate_groups(docs, config), "digest")
        .select("row.*", group.alias(group_col))
    )
    return with_struct_fields(grouped, F.col(group_col)).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the row with the smallest id from each `group_near_duplicates` group, unchanged.

    Exactly one row per group is kept, even with duplicate ids or rows. Null and blank texts are all kept.
    """
    canonical_keys = (
        _build_duplicate_groups(docs, config)
        .filter("size > 0 AND digest = keeper.digest")
        .select("keeper", "copies")
    )
    # Include the id in the join key to avoid skew from sending all copies of a text to one task.
    joined = (
        _with_digest(docs)
        .withColumn("keeper", _canonical_sort_key(F.col("row.doc_id")))
        .join(canonical_keys, "keeper", "left")
    )
    is_blank = ~null_as_false(F.col("row.text").rlike(r"\S"))
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = (
        joined.filter("copies > 1").groupBy("keeper.digest").agg(canonical_row)
    )
    return (
        joined.filter((F.col("copies") == 1) | is_blank)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _canonical_sort_key(doc_id: Column) -> Column:
    """Return the sort key whose minimum identifies a group's canonical document (`keeper`)."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "digest")


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), _text_digest())


def _sketch(config: NearDuplicateConfig, k: int | None) -> Column:
    return text_udf(
        partial(sketch_texts, config.shingle_words, k),
        "size bigint, values array<bigint>",
    )("text")


def _build_duplicate_groups(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return `size`, `copies` and `keeper` (the group's canonical `doc_id` and `digest`) for each text `digest`."""
    texts = docs.select("doc_id", _text_digest(), "text")
    sketches = with_struct_fields(texts, _sketch(config, config.sketch_size)).groupBy(
        "digest", "size", "values"
    )
    sketches = sketches.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = stage(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )

    labeled = nodes.drop("values").join(
        _find_components(nodes, texts, config), "node", "left"
    )
    labeled = checkpoint(
        labeled.withColumns(
            {
                "root": F.coalesce("root", "node"),
                "own": _canonical_sort_key(F.col("doc_id")),
            }
        )
    )
    canonical_keys = (
        labeled.groupBy("root")
        .agg(F.min("own").alias("keeper"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    groups = labeled.join(checkpoint(canonical_keys), "root", "left")
    return stage(
        groups.select(
            "digest", "size", "copies", F.coalesce("keeper", "own").alias("keeper")
        ),
        "groups",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find all links between the nodes and return their `connected_components`."""
    members = checkpoint(
        _with_block_counts(
            stage(_build_candidate_groups(nodes, config), "neighbourhoods"), config
        )
    )
    profiles = _load_member_profiles(members, nodes, texts)
    links = _verify_links(_assign_initial_blocks(members), profiles, config)
    pending = members.filter("blocks > 1")
    roots = links.groupBy("hub", "node").agg(F.min("root").alias("root"))
    fanout = _FANOUT_GROWTH_FACTOR
    while True:
        is_last_pass = F.col("blocks") <= _FANOUT_GROWTH_FACTOR * fanout
        followup_blocks = checkpoint(
            _assign_followup_blocks(
                pending, roots, F.when(~is_last_pass, fanout), config
            )
        )
        if not followup_blocks.isEmpty():
            links = links.union(_verify_links(followup_blocks, profiles, config))
        pending = pending.filter(~is_last_pass)
        roots = connected_components(links.select("node", "smallest"))
        if followup_blocks.isEmpty() or pending.isEmpty():
            return roots
        fanout *= _FANOUT_GROWTH_FACTOR


def _min_sketch_overlap(size: Column, config: NearDuplicateConfig) -> Column:
    """Return the minimum number of sketch values that a set of this size shares with any set it is linked to."""
    k = config.sketch_size
    numerator = config.ratio.numerator
    denominator = config.ratio.denominator
    min_intersection = F.floor((size * numerator + denominator - 1) / denominator)
    max_difference = F.floor(size * (denominator - numerator) / numerator)
    # Either the union fits in a sketch, or its k smallest values are a sample of it.
    return F.least(
        min_intersection,
        F.greatest(k - max_difference, F.lit(min_shared_values(k, config.ratio))),
    )


def _build_candidate_groups(nodes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return `hub, node, seats, centrality` rows such that any two linkable nodes share a candidate group (`hub`).

    A node's centrality is its total overlap with all sketches, which is highest for the text that others copy.
    """
    postings = nodes.select("node", "size", F.explode("values").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("hub")
    )
    shared_postings = postings.join(
        stage(posting_stats.filter("length > 1"), "inverted-lists"), "value"
    ).groupBy("node", "size")
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "value", "hub")))
    overlapping = shared_postings.agg(
        rarest_first["hub"].alias("hubs"), F.sum("length").alias("centrality")
    )
    # Prefix filter: if a match appears in m of a node's n posting lists, one of them is among the n - m + 1 rarest.
    prefix_length = F.greatest(
        F.size("hubs") - _min_sketch_overlap(F.col("size"), config) + 1, F.lit(0)
    ).cast("int")
    group_id = F.explode(F.array_distinct(F.slice("hubs", 1, prefix_length))).alias(
        "hub"
    )
    return overlapping.select(
        group_id,
        "node",
        F.ceil(F.col("size") / _SHINGLES_PER_SLOT).alias("seats"),
        "centrality",
    )


def _with_block_counts(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Drop singleton candidate groups and add the number of `blocks` that each remaining group needs."""
    num_blocks = F.ceil(F.sum("seats") / config.block_members).alias("blocks")
    block_counts = (
        members.groupBy("hub")
        .agg(num_blocks, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return join_lookup(members, block_counts, ["hub"])


def _load_member_profiles(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Stage `node, size, values, text` for the members, so that the corpus is read only once more."""
    member_lookup = Lookup(
        nodes.join(members, "node", "semi").select("node", "digest", "doc_id"),
        ["digest", "doc_id"],
    )
    member_texts = (
        member_lookup.join(texts).groupBy("node").agg(F.first("text").alias("text"))
    )
    return stage(
        member_lookup.join(nodes, "semi")
        .select("node", "size", "values")
        .join(member_texts, "node"),
        "profiles",
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one `block` of its candidate group, and replicate the most central to every block."""
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own_block)
    representatives = get_top_n_rows(
        members.filter("blocks > 1"),
        [F.desc("centrality"), F.desc("node")],
        _NUM_REPRESENTATIVES,
        ["hub"],
    )
    return members.withColumn("block", own_block).union(
        representatives.select(*members.columns, F.explode(other_blocks))
    )


def _assign_followup_blocks(
    members: DataFrame, roots: DataFrame, fanout: Column, config: NearDuplicateConfig
) -> DataFrame:
    """Assign blocks that compare members outside a candidate group's largest cluster with the rest of the group.

    Members are hashed into buckets (`part`), with those outside the largest cluster in the first buckets. Each pair
    of buckets forms a block, unless both are inside the cluster, where another link would be redundant. If `fanout`
    is not null, one of the pair must be among the last `fanout` buckets.
    """
    labeled = members.join(roots, roots.drop("root").columns, "left")
    labeled = checkpoint(labeled.withColumn("root", F.coalesce("root", "node")))
    clusters = labeled.groupBy("hub", "root").agg(F.sum("seats").alias("seats"))
    largest = F.max(F.struct("seats", "root"))
    bucket_counts = clusters.groupBy("hub").agg(
        largest["root"].alias("main"),
        F.ceil((F.sum("seats") - largest["seats"]) / config.block_members).alias(
            "outside"
        ),
        F.ceil(largest["seats"] / config.block_members).alias("inside"),
    )
    joined = join_lookup(
        labeled, bucket_counts.filter("outside > 0"), ["hub"]
    ).withColumn("reach", fanout)
    bucketed = joined.selectExpr(
        "*",
        "if(root = main, outside + pmod(hash(node), inside), pmod(hash(node), outside)) AS part",
        "if(part < outside + inside - reach, outside + inside - reach, 0) AS lowest",
        "if(root = main, outside, outside + inside) - 1 AS highest",
    )
    paired = bucketed.filter("lowest <= highest").withColumn(
        "other", F.explode(F.sequence("lowest", "highest"))
    )
    return paired.selectExpr(
        *members.columns, "xxhash64(least(part, other), greatest(part, other)) AS block"
    )


def _verify_links(
    blocks: DataFrame, profiles: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Verify the links in each block; return `hub, node` with the `root` and `smallest` node of the node's cluster."""
    candidates = _cluster_block_members(
        blocks.join(profiles.drop("text"), "node"), config
    )
    with_texts = candidates.withColumn("block", F.xxhash64("block", "root")).join(
        profiles.select("node", "text"), "node"
    )
    verified = _cluster_block_members(
        with_struct_fields(with_texts, _sketch(config, None)), config
    )
    return stage(verified.select("hub", "node", "root", "smallest"), "links")


def _cluster_block_members(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return `hub, block, centrality, node, root, smallest` for each member similar to another in its block."""

    @F.arrow_udf(
        "array<struct<centrality: bigint, node: bigint, root: bigint, smallest: bigint>>"
    )
    def cluster_udf(blocks: pa.Array) -> pa.Array:
        return cluster_blocks(config.ratio, config.sketch_size, blocks)

    member = F.struct("centrality", "node", "size", "values")
    grouped = members.groupBy("hub", "block").agg(
        F.sort_array(F.collect_list(member), asc=False).alias("members")
    )
    clustered = grouped.select(
        "hub", "block", cluster_udf.asNondeterministic()("members").alias("linked")
    )
    return clustered.select("hub", "block", F.inline("linked"))
