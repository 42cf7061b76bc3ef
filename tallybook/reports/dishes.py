"""Reports on dish rankings, dish co-occurrence and shop exposure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    isnull,
    lit,
    log2,
    lpad,
    posexplode_outer,
    try_divide,
    unhex,
    when,
)

from tallybook.functions.basics import (
    is_non_empty,
    parse_integer,
    sum_or_zero,
    wide_hash_columns,
)
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.cooccurrence import top_cooccurring_items
from tallybook.operators.ranking import top_per_group
from tallybook.operators.timeline import period, select_tracked_events
from tallybook.scratch import materialize
from tallybook.sources.tables import read_records, read_table


def _list_position() -> Column:
    """Return the logged position if it is a valid 1-based list position, otherwise null."""
    position = parse_integer("position")
    return when(position >= 1, position)


def get_search_impressions(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the canonical ``term``, ``parent_dish_id`` and ``columns`` for each dish impression from a search."""
    impressions = records.filter(
        is_non_empty("search_term") & col("parent_dish_id").isNotNull()
    )
    return impressions.select(
        canonical_tones("search_term").alias("term"), "parent_dish_id", *columns
    )


def get_top_dishes_per_term(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each term's top ``k`` dishes by impressions, with impression share and best and mean position."""
    dish_stats = materialize(
        get_search_impressions(records, _list_position().alias("position"))
        .groupBy("term", "parent_dish_id")
        .agg(
            count("*").alias("impressions"),
            F.min("position").alias("best_position"),
            avg("position").alias("mean_position"),
        )
    )
    top_dishes = top_per_group(
        dish_stats, ["term"], [desc("impressions"), "parent_dish_id"], k, "dish_rank"
    )
    share = (col("impressions") / col("total")).alias("share")
    return top_dishes.join(
        dish_stats.groupBy("term").agg(F.sum("impressions").alias("total")), "term"
    ).select(
        "term",
        "dish_rank",
        "parent_dish_id",
        "impressions",
        share,
        "best_position",
        "mean_position",
    )


def term_dish_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten dishes by impressions for each search term, with their positions."""
    return get_top_dishes_per_term(read_table(spark, data_dir, "impressions"))


def find_top_competitors(
    records: DataFrame, k: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """Find each dish's top ``k`` co-occurring dishes. A basket is one visitor's list within one minute."""
    list_cols = ["page_id", "block_id", "search_term"]
    impressions = select_tracked_events(
        records.dropna(subset="parent_dish_id"), *list_cols, "parent_dish_id"
    )
    hash_cols = wide_hash_columns(
        "track_id", period(60), *list_cols, *map(isnull, list_cols)
    )
    basket_id = unhex(
        concat(*(lpad(F.hex(hash_col), 16, "0") for hash_col in hash_cols))
    )
    basket_items = impressions.select(
        basket_id.alias("basket"), col("parent_dish_id").alias("item")
    )
    return top_cooccurring_items(basket_items, k, min_cooccurrences).toDF(
        "parent_dish_id", "partner_rank", "other_dish_id", "showings", "jaccard"
    )


def dish_co_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dish's top competitors: the five dishes most often shown in the same list."""
    return find_top_competitors(read_records(spark, data_dir))


def compute_shop_exposure(archived: DataFrame) -> DataFrame:
    """Compute total and sponsored impressions, position-discounted exposure, mean distance and tags per day and shop."""
    # Exploding lets collect_set buffer only distinct tags. Count measures on the first row only to avoid double counting.
    exploded = archived.dropna(subset="shop_id").select(
        "*", posexplode_outer("tags").alias("tag_no", "tag")
    )
    is_first_row = coalesce("tag_no", lit(0)) == 0
    distance = when(is_first_row, col("distance_km"))
    return exploded.groupBy("date", "shop_id").agg(
        count_if(is_first_row).alias("impressions"),
        count_if(is_first_row & col("sponsored")).alias("sponsored_impressions"),
        sum_or_zero(when(is_first_row, 1 / log2(_list_position() + 1.0))).alias(
            "exposure"
        ),
        try_divide(F.sum(distance).cast("double"), count(distance)).alias(
            "mean_distance_km"
        ),
        array_sort(collect_set("tag")).alias("tags"),
    )


def shop_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's daily exposure, using fields available only in the archive."""
    return compute_shop_exposure(read_table(spark, data_dir, "archived_impressions"))
