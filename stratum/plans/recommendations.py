"""Products that suit a user, learnt from what all users have viewed."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.numbering import numbered
from stratum.plans import silver
from stratum.schemas import schema
from stratum.session import shared_root
from stratum.sources.tables import event_log

RECOMMENDATIONS = schema("user_id string, rank int, product_id string, score double")
PAIRS_PER_BLOCK = 1_000_000  # user-product pairs in one block of users
PAIRS_PER_PRODUCT_BLOCK = 20_000_000  # a user's factors and best products are shuffled once for each of these blocks
FEW_KNOWN = 64  # users who know at most so many products are served together


def product_recommendations(events: DataFrame, per_user: int = 10, factors: int = 16, seed: int = 7) -> DataFrame:
    """The ``per_user`` best products for each user who has viewed any, leaving out those the user knows.

    View counts are factorized (implicit feedback), and products are ranked by
    the product of factors.  A user knows every product that one of their events
    names, whatever the event.  Users with fewer products left get all of them.

    Whoever knows n products finds enough new ones among their best
    ``per_user`` + n, so users are served in groups of similar n, and a few
    users with a long history do not lengthen the lists of all others.
    """
    spark = events.sparkSession
    shared_root(spark)
    pairs = (events.where("user_id IS NOT NULL AND product_id <> ''").groupBy("user_id", "product_id")
             .agg(F.count_if(F.col("event_name") == "product_view").alias("views")).checkpoint())
    viewed = pairs.where("views > 0")
    users, products = numbered(viewed, "user_id", "user"), numbered(viewed, "product_id", "product")
    known = pairs.join(users, "user_id").join(products, "product_id").select("user", "product", "views").checkpoint()
    size = known.count()
    if not size:
        return spark.createDataFrame([], RECOMMENDATIONS)

    als = ALS(userCol="user", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=factors, alpha=10.0,
              numUserBlocks=1 + size // PAIRS_PER_BLOCK, numItemBlocks=1 + size // PAIRS_PER_PRODUCT_BLOCK, seed=seed)
    model = als.fit(known.where("views > 0").select("user", "product", F.log1p("views").cast("float").alias("rating")))

    # The least FEW_KNOWN * 2^k that is not below the number of known products.
    room = F.lit(FEW_KNOWN) * F.pow(2, F.greatest(F.lit(0), F.ceil(F.log2(F.size("known") / FEW_KNOWN))))
    histories = (known.groupBy("user").agg(F.collect_list("product").alias("known"))
                 .withColumn("room", room.cast("int")).checkpoint())
    best = [model.recommendForUserSubset(histories.where(F.col("room") == row.room), per_user + row.room)
            for row in histories.select("room").distinct().collect()]
    new = F.slice(F.array_except("recommendations.product", "known"), 1, per_user)
    chosen = (reduce(DataFrame.union, best).join(histories, "user").withColumn("new", new)
              .select("user", F.posexplode(F.filter("recommendations", lambda r: F.array_contains("new", r["product"])))))
    return (chosen.select("user", (F.col("pos") + 1).alias("rank"), "col.product", F.col("col.rating").cast("double").alias("score"))
            .join(users, "user").join(products, "product").select(*RECOMMENDATIONS.names))


def product_recommendations_from(spark: SparkSession, folder: str) -> DataFrame:
    return product_recommendations(silver.fct_events(event_log(spark, folder)))
