"""Mix the sources of a corpus to target weights, in fixed-length token blocks.

1. Each source's documents are concatenated and split into blocks.
2. Each output shard samples its slot count per source from a multinomial. The probabilities are
   proportional to the sources' remaining quotas, so the mix meets each token target exactly.
3. A source's n-th draw is mapped to a block index by a pseudorandom permutation that changes every
   *epoch*, so blocks are sampled without replacement within an epoch.
4. The slots are joined to the blocks on that index.

A source's last block may be partial, as may the one that completes its target.

Edge cases: a null source is treated like any other source. Null and empty texts have size zero and
are never sampled, and a long text spans multiple blocks. Duplicate rows and rows with a null id
each count as a document. Empty input gives an empty mix. Output is deterministic for a given seed.

The source alone is never a shuffle key, so a dominant source does not cause skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.arrays import concat_ranges, mix64
from jobtide.llm.ordering import with_exclusive_prefix_sum
from jobtide.operators.joins import prevent_broadcast
from jobtide.operators.skew import get_shuffle_partitions
from jobtide.session import materialize
from jobtide.sources.literals import literal_rows

_WORD = r"[^\x20\x09-\x0D]+"
_SPACES = r"[\x20\x09-\x0D]*"
_SHARDS_PER_RUN = 16
_FEISTEL_STEPS = 6

_SOURCE_NUMBER_SCHEMA = {"name": "string", "source_no": "int"}
_SOURCE_STATS_SCHEMA = {
    "source_no": "int",
    "source_start": "long",
    "source_size": "long",
    "target": "double",
}
_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, block_length long"
)

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix. Documents from sources not listed in ``weights`` are excluded.

    The token budget is ``share`` times the total size of the listed sources. Each source is capped
    at ``max_epochs`` times its own size; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[Source, float]
    share: float = 1.0
    max_epochs: int = 3
    block_length: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Compute the target token count for each source."""
    weights = config.weights
    sources = [source for source in sizes if weights[source] > 0]
    # Allocate in the order that sources hit their cap, so any shortfall goes to the remaining ones.
    sources.sort(key=lambda source: sizes[source] / weights[source])
    remaining_weights = reversed(
        list(accumulate(weights[source] for source in reversed(sources)))
    )
    budget = config.share * sum(sizes.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source, remaining_weight in zip(sources, remaining_weights, strict=True):
        uncapped_target = budget * weights[source] / remaining_weight
        targets[source] = float(min(uncapped_target, config.max_epochs * sizes[source]))
        budget -= targets[source]
    return targets


class Mix:
    """A plan that assigns document tokens to output blocks. Planning does not shuffle any text.

    ``tokens_column`` names an array column, such as token ids. If omitted, tokens are words.
    """

    def __init__(
        self,
        documents: DataFrame,
        config: MixConfig,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
        tokens_column: str | None = None,
    ):
        self._id_column = id_column
        self._text_column = text_column
        self._tokens_column = tokens_column
        key = F.struct(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.xxhash64(tokens_column or text_column).alias("content"),
        )
        self._rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
        size = F.ifnull(F.array_size(self._tokens()), F.lit(0)).cast("long")
        self._placed, slots = _plan_mix(
            self._rows.select("key", size.alias("size")), config
        )
        self._spans = _spans(self._placed, slots, config.block_length)

    def spans(self) -> DataFrame:
        """Return one row for each document span in an output block.

        The ``length`` tokens from ``start`` in the document map to ``position`` in the block
        identified by ``shard`` and ``slot``. ``epoch`` is how many times they were sampled before.
        """
        columns = ("shard", "slot", "position", "key.source", "epoch")
        return self._spans.select(
            *columns, F.col("key.id").alias(self._id_column), "start", "length"
        )

    def taken(self) -> DataFrame:
        """Return per-document id, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        ``target`` is the source's token target, and ``taken`` is the number of tokens sampled from
        the document, including repeats.
        """
        keys = ["source_no", "offset"]
        totals = self._spans.groupBy(*keys).agg(F.sum("length").alias("taken"))
        joined = self._placed.filter("size > 0").join(
            prevent_broadcast(totals), keys, "left"
        )
        return joined.unionByName(
            self._placed.filter("size = 0"), allowMissingColumns=True
        ).select(
            F.col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "key.source",
        )

    def blocks(self) -> DataFrame:
        """Return the blocks: ``shard``, ``slot`` (contiguous from 0), ``source`` and ``tokens``."""
        rows = self._rows_with_spans([], ["shard", "slot", "position"])

        def slice_spans(tokens: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField("tokens", _slice_tokens(tokens, span)),
            )

        spans = rows.select("key.source", F.inline(_let(self._tokens(), slice_spans)))
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        return spans.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def documents(self) -> DataFrame:
        """Return a word-level mix in the input schema, with one row per sampled document and epoch.

        Fully sampled texts are unchanged. Partially sampled texts keep only the sampled words.
        """
        if self._tokens_column:
            raise ValueError("only a mix of words can be turned back into texts")
        text = F.col("row")[self._text_column]

        def concat_spans(tokens: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("spans", partial(_slice_tokens, tokens))), ""
            )

        sampled_text = _let(
            F.regexp_extract_all(text, F.lit(_WORD + _SPACES), 0), concat_spans
        )
        output_row = F.col("row").withField(
            self._text_column, F.when(F.col("whole"), text).otherwise(sampled_text)
        )
        return (
            self._rows_with_spans(["epoch"], [])
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _tokens(self) -> Column:
        row = F.col("row")
        return (
            row[self._tokens_column]
            if self._tokens_column
            else words(row[self._text_column])
        )

    def _rows_with_spans(self, group_keys: list[str], fields: list[str]) -> DataFrame:
        """Join rows to their ``spans``, collected in text order so each text is shuffled once."""
        spans = self._spans.groupBy("key", "offset", *group_keys).agg(
            F.sort_array(F.collect_list(F.struct("start", "length", *fields))).alias(
                "spans"
            ),
            (F.sum("length") == F.max("size")).alias("whole"),
        )
        # Cast to the materialized key's exact type so deduplication and the join share one shuffle.
        rows = self._rows.withColumn(
            "key", F.col("key").cast(spans.schema["key"].dataType)
        )
        return rows.dropDuplicates(["key"]).join(prevent_broadcast(spans), "key")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced in a loop."""
    return F.transform(F.array(value), func)[0]


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _plan_mix(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``offset`` within their source, and the slots of all shards.

    The data broadcast or collected here has only one row per configured source.
    """
    spark = doc_sizes.sparkSession
    names = sorted(config.weights, key=lambda name: (name is None, name))
    source_lookup = F.broadcast(
        literal_rows(spark, _SOURCE_NUMBER_SCHEMA, zip(names, count()))
    )
    join_condition = F.col("key.source").eqNullSafe(F.col("name"))
    numbered = materialize(doc_sizes.join(source_lookup, join_condition).drop("name"))
    totals = dict(numbered.groupBy("source_no").sum("size").collect())
    sizes = [totals.get(source_no, 0) for source_no in range(len(names))]
    targets = list(
        source_targets(dict(zip(names, sizes, strict=True)), config).values()
    )
    stats = literal_rows(
        spark,
        _SOURCE_STATS_SCHEMA,
        zip(count(), accumulate([0, *sizes]), sizes, targets),
    )
    doc_offsets = (
        with_exclusive_prefix_sum(
            numbered, ["source_no", "key"], F.col("size"), "offset"
        )
        .join(F.broadcast(stats), "source_no")
        .withColumn("offset", F.col("offset") - F.col("source_start"))
    )
    schedule = _Schedule(sizes, targets, config)
    num_partitions = min(schedule.runs, get_shuffle_partitions(doc_sizes))
    runs = spark.range(0, schedule.shards, _SHARDS_PER_RUN, num_partitions)
    return materialize(doc_offsets.drop("source_start")), runs.mapInArrow(
        schedule.slots, _SLOT_SCHEMA
    )


def _spans(doc_offsets: DataFrame, slots: DataFrame, block_length: int) -> DataFrame:
    """Join documents to the slots of the blocks they overlap, and compute each span.

    Fan-out is bounded: a block matches at most one document per token and one slot per epoch.
    """
    blocks = F.expr(
        f"sequence(offset DIV {block_length}, (offset + size - 1) DIV {block_length})"
    )
    block_start = F.col("block") * block_length
    offset = F.col("offset")
    start = F.greatest(offset, block_start)
    end = F.least(offset + F.col("size"), block_start + F.col("block_length"))
    span = {
        "position": start - block_start,
        "start": start - offset,
        "length": end - start,
    }
    return (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(blocks))
        .join(prevent_broadcast(slots), ["source_no", "block"])
        .withColumns(span)
        .filter("length > 0")
    )


class _Schedule:
    """Assigns a source block to each output slot.

    Shards are grouped into runs. Each run gets a proportional share of every source's draws, so
    runs can be computed independently.
    """

    def __init__(self, sizes: list[int], targets: list[float], config: MixConfig):
        self._length = config.block_length
        self._seed = config.seed
        self._sizes = np.array(sizes, np.int64)
        self._tokens = np.rint(targets).astype(np.int64)
        self._blocks = -(-self._sizes // self._length)
        epochs, remainder = np.divmod(self._tokens, np.maximum(self._sizes, 1))
        self._draws = (epochs * self._blocks - (-remainder // self._length)).tolist()
        self.shards = -(-sum(self._draws) // config.shard_blocks)
        self.runs = max(-(-self.shards // _SHARDS_PER_RUN), 1)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for the runs that start at the given shards."""
        for start in (shard for batch in batches for shard in batch[0].to_pylist()):
            end = min(start + _SHARDS_PER_RUN, self.shards)
            drawn = self._drawn_before(start)
            quota = self._drawn_before(end)
            for shard in range(start, end):
                rng = np.random.default_rng([self._seed, shard])
                counts = _multinomial(
                    rng, (quota - drawn).sum() // (end - shard), quota - drawn
                )
                sources = np.repeat(np.arange(len(counts)), counts)
                slot_keys = {
                    "shard": np.full_like(sources, shard),
                    "slot": rng.permutation(len(sources)),
                }
                yield pa.record_batch(
                    slot_keys
                    | self._drawn_blocks(sources, concat_ranges(drawn, counts))
                )
                drawn = drawn + counts

    def _drawn_before(self, shard: int) -> np.ndarray:
        return np.array([draws * shard // self.shards for draws in self._draws])

    def _drawn_blocks(
        self, sources: np.ndarray, draws: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map draws to blocks. A partial block stays last in each epoch to meet targets exactly."""
        sizes = self._sizes[sources]
        epochs, blocks = np.divmod(draws, self._blocks[sources])
        epoch_tokens = np.minimum(sizes, self._tokens[sources] - epochs * sizes)
        lengths = np.minimum(self._length, epoch_tokens - blocks * self._length)
        keys = mix64(mix64((sources << 32 | epochs).view(np.uint64)) + self._seed)
        full = blocks < sizes // self._length
        blocks[full] = permute_indices(
            blocks[full], sizes[full] // self._length, keys[full]
        )
        return {
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "block_length": lengths,
        }


def _multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample slot counts in proportion to each source's remaining quota, redrawing any excess."""
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    A Feistel network permutes a domain sized to the next power of four, and is reapplied until the
    value is in range (cycle walking). No lookup table is needed, so any task can map any index.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        mask = (1 << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                mix64(keys[pending] + (right << 8 | step)) & mask
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
