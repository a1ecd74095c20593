"""Language identification: predict the language whose PPM model encodes a text in the fewest bits.

Training is a single aggregation over all labelled text, with no count pruning. Small context trees
are broadcast so that documents are scored without a shuffle. Large ones remain in a DataFrame and
are joined to the documents' n-grams.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    try_element_at,
    unhex,
    when,
)

from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.llm.ppm import MAX_ORDER, ContextTree, code_lengths, iter_ngram_windows
from tallyhouse.llm.tasks import (
    Batches,
    Texts,
    map_arrow_batches,
    map_text_chunks,
    iter_text_chunks,
    to_utf8_bytes,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

UNDETERMINED = "und"
CONTEXT_ORDER = 3
# Only controls whether the counts are broadcast or joined; it does not affect the results.
MAX_NODES = 2_000_000
MAX_LANGUAGES = 1000

_WINDOWS_PER_SUM = 32
_COUNT_COLUMNS = ["lang", "gram", "uses"]
# Decimal sums are order-independent, so ties between languages are preserved.
_CODE_LENGTH_TYPE = "decimal(17, 14)"


@dataclass(frozen=True)
class LanguageModel:
    """An immutable context tree per language, with contexts of up to ``order`` bytes.

    If the model is too large to broadcast, ``trees`` is empty and ``table`` holds the nodes as
    ``(lang, gram, uses)``.
    """

    order: int
    trees: dict[str, ContextTree]
    table: DataFrame | None = None

    def classify(self, texts: Texts) -> pa.Array:
        """Return each text's most likely language and its posterior under a uniform prior."""
        languages = sorted(self.trees)
        bits = code_lengths(texts, [self.trees[lang] for lang in languages], self.order)
        posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        predicted_langs = pa.array(languages).take(bits.argmin(axis=0))
        return pc.make_struct(predicted_langs, posterior, field_names=["lang", "score"])

    def joined_bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute :meth:`ContextTree.bits` for distinct n-grams by joining to ``table``.

        Returns rows of ``(gram, lang, bits)``.
        """
        nodes = self.table.withColumnRenamed("gram", "node")
        node = col("node")
        count = col("uses")
        num_symbols = col("kinds")
        context = shiftright(node, 8).alias("context")
        suffix = coalesce(try_element_at(_suffixes(node, self.order), lit(-2)), node)
        suffix_counts = nodes.select(
            "lang", *alias_columns(shorter=node, shorter_uses=count)
        )
        contexts = (
            lookup(
                nodes.withColumn("shorter", suffix), suffix_counts, ["lang", "shorter"]
            )
            .groupBy("lang", context)
            .agg(
                *alias_columns(
                    kinds=F.count("*"),
                    total=F.sum(count),
                    shorter=F.sum("shorter_uses"),
                )
            )
        )
        query_nodes = ngrams.select(
            "gram", explode(_suffixes(col("gram"), self.order)).alias("node")
        )
        matched_contexts = lookup(
            query_nodes.select("*", context), contexts, "context", "inner"
        )

        longest_first = Window.partitionBy("gram", "lang").orderBy(node.desc())
        escapes = num_symbols - lag(num_symbols, default=0).over(longest_first)
        total = col("total") - lag("shorter", default=0).over(longest_first) + escapes
        inverse_prob = greatest(total, lit(1)) / greatest(
            coalesce(count, escapes), lit(1)
        )
        unseen_bytes = when(
            (col("context") == 1) & count.isNull(), 256 - num_symbols
        ).otherwise(1)
        no_longer_match = lag(count).over(longest_first).isNull()
        return (
            lookup(matched_contexts, nodes, ["lang", "node"])
            .withColumn(
                "bits",
                when(no_longer_match, log2(inverse_prob * unseen_bytes)).cast(
                    _CODE_LENGTH_TYPE
                ),
            )
            .groupBy("gram", "lang")
            .agg(F.sum("bits").cast(_CODE_LENGTH_TYPE).alias("bits"))
        )


def train_language_model(
    docs: DataFrame,
    order: int = CONTEXT_ORDER,
    max_nodes: int = MAX_NODES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model by counting the bytes that follow each context across all labelled text.

    Duplicate rows are counted each time; null and empty texts are ignored. At most
    ``MAX_LANGUAGES`` languages are supported. If the total node count exceeds ``max_nodes``, the
    model remains a table materialised in the shared directory. Empty input produces an empty model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        *alias_columns(lang=col(lang_col).cast("string"), text=to_utf8_bytes(text_col))
    )
    ngram_counts = map_arrow_batches(
        labelled.filter(col("lang").isNotNull()),
        partial(_count_ngrams, order=order),
        "lang string, gram long, uses long",
    )
    nodes = materialise(
        ngram_counts.withColumn("gram", explode(_suffixes(col("gram"), order)))
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    node_counts = dict(nodes.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(node_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with over {MAX_LANGUAGES} languages"
        )
    if sum(node_counts.values()) > max_nodes:
        return LanguageModel(order, {}, nodes)
    table = nodes.toArrow()
    nodes_by_lang = {
        lang: table.filter(pc.equal(table["lang"], lang)) for lang in node_counts
    }
    trees = {
        lang: ContextTree(lang_nodes["gram"].to_numpy(), lang_nodes["uses"].to_numpy())
        for lang, lang_nodes in nodes_by_lang.items()
    }
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, using the full text as the only input.

    Ties go to the language that sorts first. Texts that are null or contain no letters get ``und``
    with score 0, as do all texts if the model has no languages. Empty input produces no rows.
    """
    prediction_col = unique_column_name(docs, "verdict")
    if model.table is not None:
        classified = _classify_by_joins(docs, model, text_col, prediction_col)
    elif model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        classified = docs.withColumn(
            prediction_col,
            map_text_chunks(
                text_col,
                lambda texts: broadcast_model.value.classify(texts),
                "lang string, score double",
            ),
        )
    else:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    has_letter = is_true(col(text_col).rlike(r"\p{L}"))
    return classified.withColumns(
        {
            "lang_pred": when(has_letter, col(prediction_col)["lang"]).otherwise(
                UNDETERMINED
            ),
            "lang_score": when(has_letter, col(prediction_col)["score"]).otherwise(0.0),
        }
    ).drop(prediction_col)


def _count_ngrams(batches: Batches, order: int) -> Batches:
    """Pre-aggregate counts over several windows at a time, since their n-grams mostly overlap."""
    window_counts = _count_ngrams_by_window(batches, order)
    while chunk := list(islice(window_counts, _WINDOWS_PER_SUM)):
        grouped = pa.Table.from_batches(chunk).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from grouped.aggregate([("uses", "sum")]).rename_columns(
            _COUNT_COLUMNS
        ).to_batches()


def _count_ngrams_by_window(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, ngrams in iter_ngram_windows(texts, order):
                    distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
                    langs = pa.repeat(lang, len(distinct_ngrams))
                    yield pa.record_batch(
                        [langs, distinct_ngrams, counts], _COUNT_COLUMNS
                    )


def _suffixes(ngram: Column, order: int) -> Column:
    """Return an n-gram's suffixes, from the shortest to the full n-gram."""
    markers = [1 << 8 * length for length in range(1, order + 2)]
    return array_compact(array(*(when(ngram >= m, ngram % m + m) for m in markers)))


def _classify_by_joins(
    docs: DataFrame, model: LanguageModel, text_col: str, prediction_col: str
) -> DataFrame:
    """Add the :meth:`LanguageModel.classify` prediction using joins, or null for empty text."""
    digest = unhex(sha2(to_utf8_bytes(text_col), 256))
    texts = docs.select(
        *alias_columns(digest=digest, text=to_utf8_bytes(text_col))
    ).distinct()
    # Use a numeric surrogate key: it repeats on every n-gram row and is far smaller than a digest.
    texts = materialise(texts.withColumn("text_id", monotonically_increasing_id()))
    ngram_counts = map_arrow_batches(
        texts.select("text_id", "text"),
        partial(_count_ngrams_by_text, order=model.order),
        "text_id long, gram long, uses long",
    )
    ngram_bits = materialise(model.joined_bits(ngram_counts.select("gram").distinct()))
    excess_bits = col("bits") - F.min("bits").over(Window.partitionBy("text_id"))
    prediction_fields = alias_columns(
        lang=min_by("lang", struct("bits", "lang")),
        score=1 / F.sum(F.pow(0.5, "excess")),
    )
    predictions = (
        lookup(ngram_counts, ngram_bits, "gram", "inner")
        .groupBy("text_id", "lang")
        .agg(F.sum(col("uses") * col("bits")).alias("bits"))
        .withColumn("excess", excess_bits)
        .groupBy("text_id")
        .agg(struct(*prediction_fields).alias(prediction_col))
    )
    join_key = unique_column_name(docs, "digest")
    predictions_by_digest = texts.join(predictions, "text_id").select(
        col("digest").alias(join_key), prediction_col
    )
    return lookup(
        docs.withColumn(join_key, digest), predictions_by_digest, join_key
    ).drop(join_key)


def _count_ngrams_by_text(batches: Batches, order: int) -> Batches:
    """Count n-grams per text. Texts spanning multiple windows yield partial counts per window."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        for start, ngrams in iter_ngram_windows(texts, order):
            lengths = np.diff(np.clip(texts.offsets - start, 0, len(ngrams)))
            text_ids = np.repeat(batch["text_id"].to_numpy(), lengths)
            occurrences = pa.table({"text_id": text_ids, "gram": ngrams})
            grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "uses"}).to_batches()
