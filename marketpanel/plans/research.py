"""Jobs for further research on the stored tables: ad-hoc SQL, drawdowns and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.plans.inputs import landed, metrics, prices
from marketpanel.plans.sql_common import METRICS, PRICES
from marketpanel.session import new_run_dir
from marketpanel.sources import sql

#: The days on which each label reached its monthly low and high.
MONTHLY_EXTREMES = """
SELECT m.symbol, m.name, m.month,
       m.min_price, min(CASE WHEN p.price_usd = m.min_price THEN p.date END) AS low_date,
       m.max_price, min(CASE WHEN p.price_usd = m.max_price THEN p.date END) AS high_date
FROM vw_monthly_performance m
JOIN vw_price_analysis p ON p.symbol = m.symbol AND p.name = m.name AND date_format(p.date, 'yyyy-MM') = m.month
GROUP BY m.symbol, m.name, m.month, m.min_price, m.max_price"""


def run_sql(spark: SparkSession, folder: str, statement: str = MONTHLY_EXTREMES) -> DataFrame:
    """Run any Spark SQL statement over the three tables and two views of ``sources.sql``."""
    t = landed(spark, folder)
    return sql.run_sql(spark, t.coins, prices(t), metrics(t), statement)


MONTHLY_EXTREMES_SQL = f"""WITH {PRICES},
named AS (SELECT symbol, name, strftime(date, '%Y-%m') AS month, date, price_usd FROM P JOIN coins USING (crypto_id))
SELECT symbol, name, month, min(price_usd) AS min_price, arg_min(date, (price_usd, date)) AS low_date,
       max(price_usd) AS max_price, arg_min(date, (-price_usd, date)) AS high_date
FROM named GROUP BY symbol, name, month"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's deepest fall from an earlier high, with the days of high, low and recovery."""
    t = landed(spark, folder)
    quoted = prices(t).where("price_usd > 0").select("crypto_id", "date", "price_usd")
    so_far = Window.partitionBy("crypto_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # Of equal highs the earliest counts, so days order backwards.
    high = F.max(F.struct("price_usd", (-F.unix_date("date")).alias("back"))).over(so_far)
    falls = quoted.withColumn("high", high).withColumn("fall", (F.col("price_usd") / F.col("high.price_usd") - 1) * 100)
    deepest = falls.groupBy("crypto_id").agg(F.min(F.struct("fall", "date", "high")).alias("low"))
    later = quoted.join(deepest, "crypto_id").where("low.fall < 0 and date > low.date and price_usd >= low.high.price_usd")
    recovered = later.groupBy("crypto_id").agg(F.min("date").alias("recovery_date"))
    fell = F.col("low.fall") < 0
    return deepest.join(recovered, "crypto_id", "left").join(t.coins.select("crypto_id", "symbol", "name"), "crypto_id").select(
        "crypto_id", "symbol", "name",
        F.col("low.fall").alias("max_drawdown_pct"),
        F.when(fell, F.date_from_unix_date((-F.col("low.high.back")).cast("int"))).alias("peak_date"),
        F.when(fell, F.col("low.date")).alias("trough_date"),
        "recovery_date",
    )


MAX_DRAWDOWN_SQL = f"""WITH {PRICES},
q AS (SELECT crypto_id, date, price_usd AS p FROM P WHERE price_usd > 0),
h AS (SELECT *, max(p) OVER (PARTITION BY crypto_id ORDER BY date) AS high FROM q),
low AS (SELECT crypto_id, min((p / high - 1) * 100) AS fall, arg_min(date, ((p / high - 1) * 100, date)) AS trough FROM h GROUP BY crypto_id),
peak AS (SELECT low.crypto_id, max(p) AS top, arg_min(date, (-p, date)) AS day FROM low JOIN q ON q.crypto_id = low.crypto_id AND q.date <= trough GROUP BY low.crypto_id)
SELECT crypto_id, symbol, name, fall AS max_drawdown_pct,
       CASE WHEN fall < 0 THEN day END AS peak_date, CASE WHEN fall < 0 THEN trough END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(date) FROM q WHERE q.crypto_id = low.crypto_id AND q.date > trough AND q.p >= top) END AS recovery_date
FROM low JOIN peak USING (crypto_id) JOIN coins USING (crypto_id)"""


def processed_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write prices and metrics as Parquet in folders dated with the latest quoted day; read both back joined.

    Exporting the same data to the same place again replaces the files.
    """
    t = landed(spark, folder)
    out = (out or new_run_dir(spark, "exports")).rstrip("/")
    table = prices(t)
    day = table.agg(F.max("date")).first()[0]
    places = {name: f"{out}/{name}-{day}" for name in ("prices", "metrics")}
    table.write.mode("overwrite").parquet(places["prices"])
    metrics(t).write.mode("overwrite").parquet(places["metrics"])
    read = spark.read.schema(schemas.METRICS).parquet(places["metrics"])
    return spark.read.schema(schemas.PRICES).parquet(places["prices"]).join(read, ["crypto_id", "date"], "left")


PROCESSED_EXPORTS_SQL = f"""WITH {METRICS}
SELECT P.*, M.* EXCLUDE (crypto_id, date) FROM P LEFT JOIN M ON M.crypto_id = P.crypto_id AND M.date = P.date"""
