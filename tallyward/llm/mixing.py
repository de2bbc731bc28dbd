"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in a random order, which starts over for each epoch. A document's virtual
finish time is the number of words that its source has delivered by its end, divided by the source's target weight.
Sorting all queues by that time interleaves them so that every prefix holds each source's share, to within a
document. The mix is the prefix that fits the budget. Only built-in functions are used, and every running sum is
split into ranges, so a source may be of any size and there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.literals import array_literal, create_literal_df
from tallyward.functions.numbers import coalesce_zero, total
from tallyward.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    TEXT,
    add_document_keys,
    deduplicate_documents,
    extract_words,
)
from tallyward.operators.ordering import with_running_totals
from tallyward.operators.skew import lookup_join
from tallyward.schemas import DOUBLE, struct_of
from tallyward.schemas import TEXT as STRING
from tallyward.staging import stage

MAX_EPOCHS = 3

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """A planned mix of ``docs``: one of the ``entries`` for each row, and the ``schedule`` of those that are taken."""

    docs: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def account(self) -> DataFrame:
        """Each row's ``doc_id`` and ``size``, its ``source_size`` and ``target``, and the words ``taken`` from it."""
        counted = self.entries.join(
            self.schedule.groupBy("entry").agg(F.count("*").alias("times")),
            "entry",
            "left",
        )
        taken = (coalesce_zero("times") * F.col("size")).alias("taken")
        return counted.select(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self, position_as: str | None = None) -> DataFrame:
        """The rows of ``docs``, each as often as it is taken. ``position_as`` names a column for their order."""
        rows = deduplicate_documents(
            _assign_queues(self.docs), [*DOCUMENT_KEY, "queue"]
        )
        row = (
            F.col(ROW).withField(position_as, F.col("position"))
            if position_as
            else F.col(ROW)
        )
        return (
            self.schedule.join(rows, [*DOCUMENT_KEY, "queue"])
            .select(row.alias(ROW))
            .select(f"{ROW}.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words, by default as many as ``docs`` hold, from the values of their ``source``.

    ``weights`` gives the sources' weights by name, zero for any other, or is a list that repeats over the sources
    in code-point order, null last. No target exceeds ``max_epochs`` times its source; the excess goes to the other
    sources by weight. Every row counts, a repeated one too, and one without words is never taken. Ties in time go
    by source and then by the random order, which depends only on the ``seed``, the ids and the texts.
    """
    size = F.size(extract_words(F.col(TEXT))).cast("long").alias("size")
    sized = _assign_queues(docs).select(
        *DOCUMENT_KEY, "doc_id", "source", "queue", size
    )
    drawn = {
        "lot": RowRandomGenerator(seed, *DOCUMENT_KEY).bits("order"),
        "entry": F.monotonically_increasing_id(),
    }
    sized = stage(sized.withColumns(drawn), "sizes")

    sources = stage(_compute_source_weights(sized, weights), "sources")
    if budget is None:
        budget = sources.agg(total("source_size")).first()[0]
    sources = sources.withColumn(
        "target", _allocate_capped_targets(sources, budget, max_epochs)
    )
    entries = lookup_join(sized, sources, "queue", row_id="entry")

    in_queue = ["queue", "lot", *DOCUMENT_KEY, "entry"]
    offered = entries.filter((F.col("size") > 0) & (F.col("weight") > 0))
    queued = with_running_totals(offered, in_queue, {"queued": F.col("size")}).filter(
        F.col("target") > 0
    )
    last_epoch = F.least(
        F.floor(F.try_divide("target", "source_size")), F.lit(max_epochs - 1)
    )
    repeated = queued.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    delivered = (
        F.col("epoch") * F.col("source_size") + F.col("queued") - F.col("queue_start")
    )
    timed = repeated.select(
        *in_queue, "size", F.try_divide(delivered, "target").alias("finish")
    )
    served = with_running_totals(
        timed, ["finish", *in_queue], {"position": F.lit(1), "spent": F.col("size")}
    )
    return MixPlan(
        docs,
        entries,
        served.filter(F.col("spent") <= budget).select(
            "entry", *DOCUMENT_KEY, "queue", "position"
        ),
    )


def _source_queue_key(source: Column) -> Column:
    """A name for the source's queue that is never null and sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("null"))


def _assign_queues(docs: DataFrame) -> DataFrame:
    source = F.col(f"{ROW}.source").cast("string")
    return add_document_keys(docs).withColumns(
        {"source": source, "queue": _source_queue_key(source)}
    )


def _compute_source_weights(sized: DataFrame, weights: Weights) -> DataFrame:
    """Each queue's ``source_size`` and ``weight``, and as ``queue_start`` the words in weighted queues before it."""
    by_name = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if by_name else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    sources = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    if by_name:
        given = [
            {"source": source, "weight": weight}
            for source, weight in zip(weights, values)
        ]
        named = create_literal_df(
            sized.sparkSession, given, struct_of(source=STRING, weight=DOUBLE)
        )
        named = named.select(
            _source_queue_key(F.col("source")).alias("queue"), "weight"
        )
        sources = sources.join(F.broadcast(named), "queue", "left").withColumn(
            "weight", coalesce_zero("weight")
        )
    else:
        turn = ((F.col("number") - 1) % len(values)).cast("int")
        numbered = with_running_totals(sources, ["queue"], {"number": F.lit(1)})
        sources = numbered.withColumn("weight", array_literal(values, DOUBLE)[turn])
    offered = F.when(F.col("weight") > 0, F.col("source_size")).otherwise(0)
    summed = with_running_totals(sources, ["queue"], {"queue_end": offered})
    return summed.select(
        "queue",
        "source_size",
        "weight",
        (F.col("queue_end") - offered).alias("queue_start"),
    )


def _allocate_capped_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> Column:
    """Share the budget by weight, and again what the sources at their caps leave, until no more of them are."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    share, known_capped = F.lit(0.0), -1
    while True:
        is_capped = share >= cap
        capped, capped_words, open_weight = sources.agg(
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        if capped <= known_capped or not open_weight:
            return F.least(share, cap.cast("double"))
        share = weight * (budget - capped_words) / open_weight
        known_capped = capped
