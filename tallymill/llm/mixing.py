"""Mix sources to target weights by sampling whole documents to near-exact word budgets.

A source's target divided by its size gives the expected number of copies per document. Fractional
copies are rounded by pivotal sampling (Deville and Tillé, 1998): each step transfers word-weighted
probability mass between two documents until one has an inclusion probability of 0 or 1, preserving
the total mass and each document's expectation. Small groups are sampled in parallel and each passes
its one undecided document up a reduction tree, so no task has to hold an entire source.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.frames import (
    IDENTITY_COLUMNS,
    doc_id,
    identity_columns,
    let,
    checkpoint_and_cleanup,
    text_or_empty,
    deterministic_uniform,
)
from tallymill.scaling import broadcast_if_small

_WORD = r"[^\x20\x09-\x0D]+"

Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus word count across sources.

    ``weighting`` adds a ``weight`` column to a DataFrame with one row per ``source``. Each source
    is capped at ``max_epochs`` times its word count, and any excess is redistributed to the other
    sources by weight. Each node of the reduction tree processes about ``fan_in`` documents.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError(
                "A mix needs budget >= 0, max_epochs >= 1 and fan_in >= 2."
            )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("No weight may be negative.")
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    mapped_weight = from_json(lit(json.dumps(weights_by_name)), "map<string, double>")[
        col("source")
    ]
    fallback_weight = when(
        col("source").isNull(), weights.get(None, default_weight)
    ).otherwise(default_weight)
    return lambda df: df.withColumn("weight", coalesce(mapped_weight, fallback_weight))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    if not weights or min(weights) < 0:
        raise ValueError("The cycle needs weights, and none may be negative.")

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sort_key = col("source").asc_nulls_last()
        partition_id = spark_partition_id()
        partitioned_df = checkpoint_and_cleanup(
            sources_df.repartitionByRange(sort_key).withColumn("part", partition_id)
        )
        # This global window processes one row per partition, regardless of the number of sources.
        offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets_df = (
            partitioned_df.groupBy("part").count().select("part", offset.alias("first"))
        )
        rank = (
            col("first")
            + row_number().over(Window.partitionBy("part").orderBy(sort_key))
            - 1
        )
        weight = lit([float(weight) for weight in weights])[
            (rank % len(weights)).cast("int")
        ]
        joined_df = partitioned_df.join(broadcast(offsets_df), "part")
        return joined_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts, split on ASCII whitespace. Each source's sampled word count is within
    half a document of its target. Null is treated as a separate source. Documents with no words get
    zero copies. Duplicate rows are rounded as one document and get the same copy count. The result
    depends only on row values and the seed, not on row order or partitioning.
    """
    return _build_plan(docs, config).drop(*IDENTITY_COLUMNS)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    copies_df = (
        _build_plan(docs, config)
        .filter(col("copies") > 0)
        .select(*IDENTITY_COLUMNS, "copies")
        .distinct()
    )
    keyed_df = docs.select(*_identity_columns(), struct("*").alias("row"))
    joined_df = keyed_df.join(
        checkpoint_and_cleanup(copies_df).hint("merge"), IDENTITY_COLUMNS
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _identity_columns() -> list[Column]:
    return identity_columns(_source().isNull(), _source())


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
    doc_sizes_df = checkpoint_and_cleanup(
        docs.select(doc_id(), *_identity_columns(), _source(), word_count)
    )
    source_aggs = F.sum("size").alias("source_size"), count("*").alias("documents")
    sources_df = _with_targets(
        checkpoint_and_cleanup(
            config.weighting(doc_sizes_df.groupBy("source").agg(*source_aggs))
        ),
        config,
    )
    max_source_docs = sources_df.agg(F.max("documents")).first()[0] or 0
    lookup_df = broadcast_if_small(sources_df.withColumnRenamed("source", "name"))
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    rates_df = doc_sizes_df.join(
        lookup_df, col("source").eqNullSafe(col("name"))
    ).withColumn("rate", rate)
    rounded_up_df = _select_rounded_up(rates_df, max_source_docs, config).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    return rates_df.join(rounded_up_df.hint("merge"), IDENTITY_COLUMNS, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies, *IDENTITY_COLUMNS
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling: scale up uncapped sources to meet the budget."""
    word_cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = word_cap <= weight * scale
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.withColumn("target", least(word_cap, weight * scale))
        scale = next_scale


def _select_rounded_up(
    rates_df: DataFrame, max_source_docs: int, config: MixConfig
) -> DataFrame:
    """Return the identity columns of documents whose fractional copy count is rounded up."""
    num_leaves = ceil(col("documents") / config.fan_in)
    sample_key = xxhash64(lit(config.seed), *IDENTITY_COLUMNS)
    word_count = F.sum("size").cast("double")
    candidate = struct(
        sample_key.alias("draw"),
        *IDENTITY_COLUMNS,
        word_count.alias("words"),
        (word_count * col("part")).alias("mass"),
    )
    pending_df = (
        rates_df.withColumns(
            {"part": col("rate") % 1, "node": pmod(sample_key, num_leaves)}
        )
        .filter(col("part") > 0)
        .groupBy("source", "node", "part", *IDENTITY_COLUMNS)
        .agg(candidate.alias("held"))
    )
    selected_dfs, num_nodes = [], max_source_docs
    while not selected_dfs or num_nodes > 1:
        num_nodes = math.ceil(num_nodes / config.fan_in)
        candidates = sort_array(collect_list("held")).alias("field")
        candidates_df = pending_df.groupBy("source", "node").agg(candidates)
        sample_result = _pivotal_sample(col("field"), config.seed).alias("outcome")
        results_df = checkpoint_and_cleanup(
            candidates_df.select("source", "node", sample_result)
        )
        selected_dfs.append(results_df.select(inline("outcome.winners")))
        pending_df = results_df.selectExpr(
            "source", f"node DIV {config.fan_in} AS node", "outcome.held"
        )
    # Each source's last undecided document cannot be paired, so round it to the nearest integer.
    last_selected_df = pending_df.select("held.*").filter(
        2 * col("mass") >= col("words")
    )
    return reduce(
        DataFrame.unionByName, selected_dfs, last_selected_df.select(*IDENTITY_COLUMNS)
    )


def _pivotal_sample(candidates: Column, seed: int) -> Column:
    """Run sequential pivotal sampling over an array of candidates.

    Return a struct of the selected documents (``winners``) and the one left undecided (``held``).
    """

    def build_state(pending: Column, mass: Column, selected: Column) -> Column:
        return struct(
            pending.withField("mass", mass).alias("held"), selected.alias("winners")
        )

    def apply_pivotal_step(state: Column, candidate: Column) -> Column:
        pending = state["held"]
        selected = state["winners"]
        total_mass = pending["mass"] + candidate["mass"]
        max_mass = least(pending["words"], total_mass)
        min_mass = greatest(lit(0.0), total_mass - candidate["words"])
        random_value = deterministic_uniform(
            lit(seed), pending["draw"], candidate["draw"]
        )
        pending_gains_mass = (
            random_value * (max_mass - min_mass) < pending["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            updated_selected = array_append(
                selected, struct(*(recipient[c].alias(c) for c in IDENTITY_COLUMNS))
            )
            recipient_selected_state = build_state(
                donor, total_mass - recipient["words"], updated_selected
            )
            donor_rejected_state = build_state(recipient, total_mass, selected)
            return when(
                total_mass >= recipient["words"], recipient_selected_state
            ).otherwise(donor_rejected_state)

        ordered_pair = when(pending_gains_mass, array(pending, candidate))
        return let(ordered_pair.otherwise(array(candidate, pending)), transfer_mass)

    empty_selection = array().cast("array<struct<id: long, tag: long>>")
    initial_state = build_state(candidates[0], candidates[0]["mass"], empty_selection)
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, apply_pivotal_step
    )
