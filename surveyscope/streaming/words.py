"""Top words of every verbatim slice, kept current while responses stream in.

Counts can be taken back by subtraction, but first occurrences, which decide
between equally frequent words, cannot: when an edit removes a word's first
occurrence, the next one must take over. So the places of the earliest few
uses of a word are kept with its count. Only if edits remove all of
those are the next ones looked up in the log of current responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.functions.expressions import CONTENT_WORD_PATTERN, WORD_PATTERN, lower_text, sql_string, theme_marks
from surveyscope.operators.words import place_of, slice_word_counts, top_words
from surveyscope.plans.publish import POINTER, publish_version, read_back, read_versioned
from surveyscope.sources import storage
from surveyscope.spec import SurveySpec
from surveyscope.streaming.changes import SIGN, ChangeLog, batch_name

KEPT = 16


def with_words(batch: DataFrame, spec: SurveySpec) -> DataFrame:
    """The batch with ``cells``: per channel its sentiment, matched themes and content words with their positions."""
    stop = f"AND x.word NOT IN ({', '.join(map(sql_string, spec.stop_words))})" if spec.stop_words else ""
    words = (f"filter(transform(regexp_extract_all(_lt, {sql_string(WORD_PATTERN)}, 0), (w, i) -> named_struct('word', w, 'position', i + 1)), "
             f"x -> x.word RLIKE {sql_string(CONTENT_WORD_PATTERN)} {stop})")
    cells = []
    for i, c in enumerate(spec.channels):
        batch = batch.withColumn("_lt", lower_text(F.col(f"`{c.text_column}`"))) \
            .withColumn(f"_themes{i}", theme_marks("_lt", spec)).withColumn(f"_words{i}", F.expr(words))
        cells.append(F.struct(F.lit(c.name).alias("channel"), F.col(f"`{c.sentiment_column}`").cast("string").alias("sentiment"),
                              F.col(f"_themes{i}").alias("themes"), F.col(f"_words{i}").alias("words")))
    return batch.withColumn("cells", F.array(*cells))


def used_words(rows: DataFrame, spec: SurveySpec, *keys: str) -> DataFrame:
    """(at, word, place) of every use of a word.

    ``at`` holds region, channel, sentiment and matched themes; texts on no theme are in no slice.
    """
    cells = rows.select(spec.id_column, *keys, spec.region_column, F.inline("cells")).where("contains(themes, '1')")
    at = F.struct(F.col(spec.region_column).alias("region"), "channel", "sentiment", "themes").alias("at")
    return cells.select(spec.id_column, *keys, at, F.inline("words")) \
        .select(*keys, "at", "word", place_of(F.col(spec.id_column), F.col("position")).alias("place"))


def earliest(uses: DataFrame, *keys: str) -> DataFrame:
    """(at, word, places): the first few places of each word, in order.

    Every task passes on no more than these, however often a word is used.
    """
    order = Window.partitionBy("at", "word", *keys).orderBy("place")
    return uses.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= KEPT) \
        .groupBy("at", "word", *keys).agg(F.sort_array(F.collect_list("place")).alias("places"))


def changed_counts(known: DataFrame, used: DataFrame) -> DataFrame:
    """The (at, word, n, places) table after a batch's signed uses.

    ``places`` is null where all known ones are gone but others must be left.
    """
    by = ["at", "word"]
    # Known places are a word's first ones, so only the first of those taken back can be among them.
    first = earliest(used, SIGN).select(*by, F.lit(0).alias("n"), *(F.when(F.col(SIGN) == s, F.col("places")).alias(c) for c, s in (("added", 1), ("gone", -1))))
    change = used.groupBy(*by).agg(F.sum(SIGN).alias("n")).select(*by, "n", *(F.lit(None).cast(first.schema[c].dataType).alias(c) for c in ("added", "gone")))
    rows = known.select(*by, "n", F.col("n").alias("before"), "places", *(F.lit(None).cast(first.schema[c].dataType).alias(c) for c in ("added", "gone"))) \
        .unionByName(change.unionByName(first), allowMissingColumns=True)
    none = F.array().cast(first.schema["added"].dataType)
    totals = rows.groupBy(*by).agg(F.sum("n").alias("n"), F.coalesce(F.sum("before"), F.lit(0)).alias("before"),
                                   *(F.coalesce(F.first(c, ignorenulls=True), none).alias(c) for c in ("places", "added", "gone"))).where("n > 0")
    # A new place is among the first ones if all places were known, or if it comes before a known one.
    places = F.expr("array_sort(concat(array_except(places, gone), filter(added, p -> before = size(places) OR p < array_max(places))))")
    return totals.select(*by, "n", F.slice(places, 1, KEPT).alias("places")).withColumn("places", F.when(F.size("places") > 0, F.col("places")))


def fold_words(spec: SurveySpec, root: str):
    """What a micro-batch does: note its changes, bring the counts up to date, publish the top words."""
    log = ChangeLog(root, spec, [F.col(spec.region_column), F.col("cells")])

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_name(batch_id)
        # Texts are shorter than their lists of words, so they are what moves between tasks.
        texts = [spec.updated_column, spec.region_column, *(n for c in spec.channels for n in (c.text_column, c.sentiment_column))]
        latest = batch.groupBy(spec.id_column).agg(F.max(F.struct(*(F.col(f"`{n}`") for n in dict.fromkeys(texts)))).alias("_row"))
        rows = log.signed(with_words(latest.select(spec.id_column, "_row.*"), spec), batch_id)
        used = used_words(rows, spec, SIGN)
        schema = T.StructType([*used.schema.fields[1:3], T.StructField("n", T.LongType()), T.StructField("places", T.ArrayType(used.schema["place"].dataType))])
        table = f"{root}/counts"
        if not (storage.read_text(spark, f"{table}/{POINTER}") or "").startswith(version):
            known = read_versioned(spark, table, schema)
            known = spark.createDataFrame([], schema) if known is None else known
            draft = f"{table}/{version}-draft"
            changed_counts(known, used).write.mode("overwrite").parquet(draft)
            counts = read_back(spark, draft, schema)
            if counts.where("places is null").isEmpty():
                storage.write_text(spark, f"{table}/{POINTER}", f"{version}-draft")
            else:
                publish_version(looked_up(counts, log.current(spark, batch_id), spec), table, version)
        publish_version(current_top_words(spark, table, schema, spec), f"{root}/top", version)

    return fold


def looked_up(counts: DataFrame, current: DataFrame, spec: SurveySpec) -> DataFrame:
    """``counts`` with the missing places taken from the current responses."""
    missing = counts.where("places is null").select("at", "word")
    found = earliest(used_words(current, spec).join(missing, ["at", "word"], "left_semi")).withColumnRenamed("places", "found")
    return counts.join(found, ["at", "word"], "left").select("at", "word", "n", F.coalesce("places", "found").alias("places"))


def current_top_words(spark: SparkSession, table: str, schema: T.StructType, spec: SurveySpec) -> DataFrame:
    counts = read_versioned(spark, table, schema)
    fine = counts.select(F.col("at.region").alias(spec.region_column), "at.channel", "at.sentiment", F.col("at.themes").alias("_themes"),
                         "word", "n", F.col("places")[0].alias("_first"))
    return top_words(slice_word_counts(fine, spec))
