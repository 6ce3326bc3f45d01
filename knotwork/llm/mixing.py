"""Mix sources to target weights by allocating fixed-size blocks of words with the Sainte-Laguë method."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arrays import count_not_above
from knotwork.llm.columns import (
    document_key,
    nulls_last_key,
    deduplicate_by_document_key,
    unpack_row,
    word_count,
)
from knotwork.plans.frames import repartition_small_scan
from knotwork.plans.scratch import materialize, materialize_with_metric, release
from knotwork.plans.skew import broadcast_if_small, join_skewed, materialize_with_size
from knotwork.plans.slices import RangeSlices, number_per_key

MAX_REPEATS = 3
SHARD_COUNT = 8
BLOCK_WORDS = 2048
TARGET_TOLERANCE = 0.01


class Mixture(NamedTuple):
    """Sampling plan for a data mixture.

    `documents` has one row per input row: its `document` key, `doc_id`, `source`, `size` in words, `source_size`, the
    source's `target`, the sampled `pieces` (each a `shard` and an end-exclusive word range) and their total word count,
    `taken`. `quotas` has the number of `blocks` of size `block_words` allocated to each `source` in each `shard`.
    """

    documents: DataFrame
    quotas: DataFrame
    block_words: int


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame | None,
    *,
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    shard_count: int = SHARD_COUNT,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    repeats_apart: bool = False,
) -> Mixture:
    """Allocate `budget_share` of the total word count across sources by `weights`, a table of `source` and `weight`.

    If `weights` is None, sources are weighted by size. Each target is capped at `max_repeats` times the source size,
    and the excess is redistributed to the other sources. Each source's documents are concatenated in a seeded order,
    repeated and split into blocks, and each shard takes its quota of consecutive blocks. Repeat counts within a source
    therefore differ by at most one, and at most one document per source is truncated. If a source is so small that
    full blocks would miss its target by more than `TARGET_TOLERANCE`, it ends with a partial block. Duplicate rows are
    adjacent in the seeded order unless `repeats_apart` is set, which gives each copy its own random sort key.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null and empty
    texts have no words and are not sampled. Very long texts span multiple blocks. Duplicate rows and rows with a null
    id are treated as separate documents. Tied quotients go to the source that sorts first. Other columns are ignored,
    empty input gives an empty mixture, and the result is independent of input order and partitioning.
    """
    if min(max_repeats, shard_count, block_words) < 1 or budget_share < 0:
        raise ValueError(
            "max_repeats, shard_count and block_words must be positive, and budget_share not negative"
        )
    texts = repartition_small_scan(
        documents.select("doc_id", "text", "source"), "doc_id"
    )
    doc_sizes = texts.select(
        document_key(_stratum()), "source", _stratum(), word_count().alias("size")
    )
    sort_keys = {
        "draw": F.xxhash64(F.lit(seed), "document"),
        "row_no": F.monotonically_increasing_id(),
    }
    doc_sizes, row_count = materialize_with_metric(doc_sizes.withColumns(sort_keys))
    if repeats_apart:
        numbered = number_per_key(doc_sizes, ["draw"], ["row_no"], "copy")
        previous_doc_sizes = doc_sizes
        doc_sizes = materialize(
            numbered.withColumn("draw", F.xxhash64("draw", "copy")).drop("copy")
        )
        release(previous_doc_sizes)

    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size")
    )
    if weights is None:
        weighted = sources.withColumn("weight", F.col("source_size"))
    else:
        weighted = sources.join(
            weights.groupBy(_stratum()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = compute_capped_targets(sources, budget_share, max_repeats)
    block_count = round((targets.agg(F.sum("target")).first()[0] or 0) / block_words)

    # Sainte-Laguë allocations never shrink as the total grows, so shard quotas are differences of cumulative ones.
    cumulative_blocks = [
        block_count * shard // shard_count for shard in range(shard_count + 1)
    ]
    allocations = targets.join(
        allocate_sainte_lague(targets.select("stratum", "target"), cumulative_blocks),
        "stratum",
    )
    allocations, allocation_bytes = materialize_with_size(
        allocations.withColumn("bounds", _shard_boundaries(block_words)).drop("seats")
    )
    release(sources)
    bounds = F.col("bounds")
    shards = F.sequence(F.lit(0), F.lit(shard_count - 1))
    blocks = F.transform(
        shards, lambda shard: F.ceil((bounds[shard + 1] - bounds[shard]) / block_words)
    )
    quotas = allocations.select("source", F.posexplode(blocks).alias("shard", "blocks"))

    doc_offsets = RangeSlices(doc_sizes, ["stratum"], list(sort_keys), row_count).scan(
        doc_sizes, sums={"reach": F.col("size")}
    )
    source_bounds = broadcast_if_small(
        allocations.select("stratum", "source_size", "target", bounds), allocation_bytes
    )
    planned = join_skewed(doc_offsets, source_bounds, "stratum").withColumn(
        "pieces", _shard_overlaps(max_repeats, shard_count)
    )
    sampled_words = F.aggregate(
        "pieces",
        F.lit(0).cast("long"),
        lambda acc, piece: acc + piece["end"] - piece["start"],
    )
    columns = [
        "document",
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "pieces",
    ]
    return Mixture(
        planned.select(*columns, sampled_words.alias("taken")), quotas, block_words
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixed corpus by emitting each planned row, with all its columns, as many times as it was sampled.

    Texts are never truncated: a source's one partial copy is included if at least half of it was sampled. Rows with
    the same id, text and source are interchangeable.
    """
    sampled = mixture.documents.filter(F.col("taken") > 0).groupBy("document")
    copy_counts = sampled.agg(
        F.round(F.sum("taken") / F.max("size")).cast("long").alias("copies")
    ).filter("copies > 0")
    selected = deduplicate_by_document_key(documents, _stratum()).join(
        copy_counts, "document"
    )
    return unpack_row(
        selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def assign_shards(
    documents: DataFrame,
    *,
    shard_count: int = SHARD_COUNT,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of a mixed corpus a `shard` based on the source quotas, and a seeded sort key, `place`.

    Each shard preserves the corpus's source mix, and sorting by `place` spreads out duplicates. A document goes to the
    shard in which it starts. Documents outside every block, such as empty ones, go to the last shard. No rows are added
    or dropped.
    """
    shard_options = dict(shard_count=shard_count, block_words=block_words, seed=seed)
    plan = plan_mixture(
        documents, None, max_repeats=1, repeats_apart=True, **shard_options
    )
    shard = F.coalesce(F.get("pieces", 0)["shard"], F.lit(shard_count - 1)).alias(
        "shard"
    )
    assigned = deduplicate_by_document_key(documents, _stratum()).join(
        plan.documents.groupBy("document", shard).count(), "document"
    )
    copies = assigned.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    sort_key = F.xxhash64(F.lit(seed), "document", "shard", "copy")
    return unpack_row(copies.withColumn("place", sort_key), "shard", "place")


def compute_capped_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` column from `source_size` and `weight`, redistributing excess until no source exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_repeats
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def allocate_sainte_lague(votes: DataFrame, house_sizes: list[int]) -> DataFrame:
    """Return each party's `seats` as an array with one count for each of the ascending `house_sizes`.

    `votes` has two columns: the party and its vote count. Seats go to the highest quotients votes / 1, votes / 3,
    votes / 5 and so on. Rounding changes a party's share by at most half a seat, so only the quotients near the cutoff,
    about one per party, need to be ranked.
    """
    party_column = votes.columns[0]
    votes = votes.toDF("party", "votes")
    total_votes, party_count = votes.agg(F.sum("votes"), F.count("*")).first()

    def estimate_seats(house_size: Column) -> Column:
        return F.floor(
            F.col("votes") / (total_votes or 1) * F.greatest(house_size, F.lit(0)) + 0.5
        )

    house_size = F.col("house")
    margin = party_count / 2 + 1
    shares = votes.select(
        "*",
        F.posexplode(F.lit(house_sizes).cast("array<long>")).alias("house_no", "house"),
    )
    shares = shares.withColumn("safe", estimate_seats(house_size - margin))
    remaining_seats = shares.groupBy("house_no").agg(
        (F.max(house_size) - F.sum("safe")).alias("open")
    )
    candidates = shares.withColumn(
        "seat",
        F.explode(
            F.sequence(F.col("safe") + 1, estimate_seats(house_size + margin) + 1)
        ),
    )
    candidates = candidates.withColumn(
        "negated_quotient", -F.col("votes") / (2 * F.col("seat") - 1)
    )
    ranked = number_per_key(
        candidates, ["house_no"], ["negated_quotient", "party"], "rank"
    )
    seats = F.max("safe") + F.count_if(F.col("rank") <= F.col("open"))
    allocations = (
        ranked.join(F.broadcast(remaining_seats), "house_no")
        .groupBy("party", "house_no")
        .agg(seats.alias("seats"))
    )
    ordered_seats = F.sort_array(F.collect_list(F.struct("house_no", "seats")))["seats"]
    return allocations.groupBy("party").agg(ordered_seats).toDF(party_column, "seats")


def _stratum() -> Column:
    return nulls_last_key(F.col("source")).alias("stratum")


def _shard_boundaries(block_words: int) -> Column:
    """Return each shard's starting word offset within a source, followed by the last shard's end offset."""
    allocated_words = F.element_at("seats", -1) * block_words
    target = F.col("target")
    end = F.when(
        F.abs(allocated_words - target) <= TARGET_TOLERANCE * target, allocated_words
    ).otherwise(F.round(target).cast("long"))
    starts = F.transform(
        F.slice("seats", 1, F.size("seats") - 1),
        lambda block_count: F.least(block_count * block_words, end),
    )
    return F.array_append(starts, end)


def _shard_overlaps(max_repeats: int, shard_count: int) -> Column:
    """Return the word ranges where a document overlaps each shard, across all repetitions of its source."""
    size, bounds = F.col("size"), F.col("bounds")

    def find_shard(word_offset: Column) -> Column:
        return (
            F.least(
                count_not_above(bounds, word_offset, shard_count + 1),
                F.lit(shard_count),
            )
            - 1
        )

    def split_by_shard(doc_start: Column) -> Column:
        def compute_overlap(shard: Column) -> Column:
            start = F.greatest(bounds[shard] - doc_start, F.lit(0))
            end = F.least(bounds[shard + 1] - doc_start, size)
            return F.struct(
                shard.alias("shard"), start.alias("start"), end.alias("end")
            )

        overlaps = F.transform(
            F.sequence(find_shard(doc_start), find_shard(doc_start + size)),
            compute_overlap,
        )
        return F.filter(overlaps, lambda overlap: overlap["start"] < overlap["end"])

    starts = [
        F.col("reach") - size + repetition * F.col("source_size")
        for repetition in range(max_repeats)
    ]
    return F.flatten(F.transform(F.array(*starts), split_by_shard))
