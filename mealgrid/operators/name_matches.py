"""Foods whose names have most words in common, whatever their order, case and punctuation.

Names aren't compared all with all. Names that share a rare word meet under it. For all other
pairs only common words count, so names with the same common words and number of words stand
for each other, however many there are: only the first food of each such group is compared.
Those meet under pairs of common words: if two names are similar enough, their rarest shared
words lie among the rarest words of each. Single words do where names are too short to need
to share two. The better the match that a name already has, the fewer pairs it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SIMILARITY = 0.5
#: Words that at most so many different catalog names have are rare.
RARE_USES = 100


def words_of(name: Column) -> Column:
    """Distinct words of a name in lower case: runs of letters, combining marks and numbers."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))


def _with_common(names: DataFrame, common: DataFrame) -> DataFrame:
    """``names`` by ``words`` with their ``common`` words, rarest first, and the ``size`` of all words."""
    found = (names.select("words", F.explode("words").alias("word")).join(F.broadcast(common), "word")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("common")))
    return names.join(found, "words").withColumn("size", F.size("words"))


def _with_keys(groups: DataFrame, least: Column) -> DataFrame:
    """``groups`` with each ``key`` under which they meet all others of at least that similarity."""
    # At least so many words are shared with any name that is similar enough.
    shared = F.greatest(F.ceil(F.col("size") * least - 1e-9).cast("int"), F.lit(1))
    rarest = groups.withColumn("shared", shared).where(F.size("common") >= F.col("shared")).withColumn(
        "rarest", F.slice("common", F.lit(1), F.size("common") - F.col("shared") + 2))
    pairs = F.flatten(F.transform("rarest", lambda a, i: F.transform(
        F.slice("rarest", i + 2, F.size("rarest")), lambda b: F.concat_ws(" ", a, b))))
    singles = F.when(F.col("shared") <= 1, F.col("rarest")).otherwise(F.array().cast("array<string>"))
    return rarest.withColumn("key", F.explode(F.concat(pairs, singles))).drop("shared", "rarest")


def _similarity(shared: Column, size: Column, other: Column) -> Column:
    return shared / (size + other - shared)


def _best(pairs: DataFrame, by: list[str]) -> DataFrame:
    """The most similar food of each name, the lowest food_id among equals."""
    return pairs.groupBy(*by).agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "food")).alias("best"))


def probable_catalog_matches(file_foods: DataFrame, food_items: DataFrame,
                             min_similarity: float = DEFAULT_MIN_SIMILARITY) -> DataFrame:
    """For each ``food_name`` of ``file_foods``, the catalog food with the most similar name.

    Similarity is the share of both names' different words that they have in common. Equally
    similar foods give way to the lowest ``food_id``. Names without a food of at least
    ``min_similarity``, which must be above 0, have no row; so have names without words.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    names = file_foods.select(F.col("food_name").alias("file_food_name"), words_of(F.col("food_name")).alias("words")).distinct()
    # Of foods with the same words, only the first can be the answer.
    catalog = (food_items.select("food_id", "food_name", words_of(F.col("food_name")).alias("words"))
               .groupBy("words").agg(F.min(F.struct("food_id", "food_name")).alias("food")))
    uses = catalog.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    wanted = names.select("words").distinct()
    enough = F.col("similarity") >= min_similarity

    offered = catalog.select(F.col("words").alias("food_words"), "food", F.explode("words").alias("word"))
    rare = offered.join(uses.where(F.col("uses") <= RARE_USES), "word")
    by_rare = _best(wanted.select("words", F.explode("words").alias("word")).join(rare, "word").withColumn(
        "similarity", _similarity(F.size(F.array_intersect("words", "food_words")), F.size("words"), F.size("food_words")))
        .where(enough), ["words"])

    common = uses.where(F.col("uses") > RARE_USES)
    foods = (_with_common(catalog, common).groupBy("common", "size").agg(F.min("food").alias("food")))
    # Foods with the very same common words are found at once. Only others as similar can be better.
    same = foods.groupBy("common").agg(F.min("size").alias("food_size"))
    known = F.greatest(F.lit(float(min_similarity)), -F.col("best.unlike"),
                       _similarity(F.size("common"), F.col("size"), F.col("food_size")))
    asked = (_with_common(wanted, common).join(by_rare, "words", "left").join(same, "common", "left")
             .select("words", "common", "size", known.alias("least")))
    group = ["common", "size", "least"]
    # Few bytes of keys make many pairs, so their number of tasks isn't left to their size.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = _with_keys(asked.select(*group).distinct(), F.col("least")).repartition(tasks, "key").join(
        _with_keys(foods, F.lit(min_similarity)).select(
            "key", F.col("common").alias("food_common"), F.col("size").alias("food_size"), "food"), "key")
    # A name can't be more similar than their sizes are.
    met = met.where((F.least("size", "food_size") >= F.greatest("size", "food_size") * F.col("least") - 1e-9))
    by_common = _best(met.withColumn("similarity", _similarity(
        F.size(F.array_intersect("common", "food_common")), F.col("size"), F.col("food_size"))).where(enough), group)

    best = (by_rare.unionByName(asked.join(by_common, group).select("words", "best"))
            .groupBy("words").agg(F.min("best").alias("best")))
    return names.join(best, "words").select(
        "file_food_name", "best.food.food_id", "best.food.food_name", (-F.col("best.unlike")).alias("similarity"))
