"""Groups linked by shared members: MinHash similarity and connected components.

Both work on the distinct (group, member) pairs and never list the pairs of
groups a member belongs to, which for a member of many groups would be
quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators import components
from rsvpflow.session import materialize, shared_dir

# MinHash signature length and LSH banding: 128 bands of 4 hashes miss a pair
# with similarity 0.6 in about 2 of 100 million cases.
SIGNATURE = 512
BANDS = 128
ROWS_PER_BAND = SIGNATURE // BANDS


def member_pairs(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("group_id").isNotNull() & F.col("member_id").isNotNull())
        .select("group_id", "member_id")
        .distinct()
    )


def minhash_signatures(pairs: DataFrame, min_members: int = 5, k: int = SIGNATURE) -> DataFrame:
    """Per group with at least ``min_members`` members: ``sig``, the minimum of
    each of ``k`` seeded 64-bit hashes over its members.

    One hash aggregation holds ``k`` running minima per group (partial
    aggregation keeps one such buffer per group and task), so no row is
    repeated per hash function and a group with many members is reduced in
    every task before the shuffle.
    """
    member = F.col("member_id")
    minima = [F.min(F.xxhash64(member, F.lit(i))).alias(f"h{i}") for i in range(k)]
    sigs = pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"), *minima)
    return sigs.where(F.col("members") >= min_members).select(
        "group_id", F.array(*[F.col(f"h{i}") for i in range(k)]).alias("sig")
    )


def similar_groups(detail: DataFrame, report_at: float = 0.5, min_members: int = 5) -> DataFrame:
    """Pairs of groups whose Jaccard similarity of member sets is at least
    ``report_at``, with ``group_a`` before ``group_b`` by code point.

    Candidates are pairs that agree on all hashes of at least one LSH band of
    their MinHash signatures. For each candidate the similarity is then
    computed exactly: the members of the smaller group of the pair are matched
    against the larger one's, which touches only the members of candidate
    pairs, never all pairs of groups that share a member.
    """
    shared_dir(detail.sparkSession)
    pairs = member_pairs(detail).checkpoint(eager=True)
    sigs = minhash_signatures(pairs, min_members).checkpoint(eager=True)
    bands = sigs.select(
        "group_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(F.slice(F.col("sig"), b * ROWS_PER_BAND + 1, ROWS_PER_BAND)),
            )
        ).alias("band", "bh"),
    )
    a, b = bands.alias("a"), bands.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bh") == F.col("b.bh")) & (F.col("a.group_id") < F.col("b.group_id")))
        .select(F.col("a.group_id").alias("group_a"), F.col("b.group_id").alias("group_b"))
        .distinct()
    )
    sizes = pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
    sized = (
        candidates.join(sizes.select(F.col("group_id").alias("group_a"), F.col("n").alias("na")), "group_a")
        .join(sizes.select(F.col("group_id").alias("group_b"), F.col("n").alias("nb")), "group_b")
        .withColumn("small", F.when(F.col("na") <= F.col("nb"), F.col("group_a")).otherwise(F.col("group_b")))
        .withColumn("large", F.when(F.col("na") <= F.col("nb"), F.col("group_b")).otherwise(F.col("group_a")))
    )
    # Walk the members of the smaller group of each candidate and keep those
    # the larger group also has: the work is the smaller group's size.
    walked = sized.select("group_a", "group_b", "small", "large").join(
        pairs.select(F.col("group_id").alias("small"), "member_id"), "small"
    )
    shared = walked.join(
        pairs.select(F.col("group_id").alias("large"), "member_id"), ["large", "member_id"], "left_semi"
    ).groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("inter"))
    inter = F.coalesce(F.col("inter"), F.lit(0))
    scored = sized.join(shared, ["group_a", "group_b"], "left").select(
        "group_a",
        "group_b",
        (inter / (F.col("na") + F.col("nb") - inter)).cast("double").alias("jaccard_estimate"),
    )
    return scored.where(F.col("jaccard_estimate") >= F.lit(report_at))


def connected_components(detail: DataFrame) -> DataFrame:
    """Label every group with the smallest group_id of its connected component,
    where groups are linked by shared members.

    Each member links its groups to the smallest of them, one link per group and
    member instead of one per pair of groups. The components of these links take a
    number of rounds that grows with the logarithm of the number of groups.
    """
    pairs = materialize(member_pairs(detail), "group-members")
    least = pairs.groupBy("member_id").agg(F.min("group_id").alias("b"))
    links = pairs.join(least, "member_id").select(F.col("group_id").alias("a"), "b").distinct()
    found = components.connected_components(links)
    groups = pairs.select("group_id").distinct()
    return groups.join(found, F.col("group_id") == F.col("node"), "left").select(
        "group_id", F.coalesce("component", "group_id").alias("component"))
