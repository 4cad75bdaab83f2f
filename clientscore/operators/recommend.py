"""Product matching: which catalogue products suit a scored request.

A product matches when (income = income_investment OR accumulation = accumulation_investment)
AND risk <= risk_propensity, compared as FLOAT with an inclusive bound; a NULL or NaN product
field fails its test, and a product matching on both sides counts once.

The OR would force a nested-loop join. Instead the (size-checked) catalogue is keyed by every
pair of category values a request can present: each income value of the catalogue plus "other",
times each accumulation value plus "other". A key row lists the products matching that pair.
Requests then need one broadcast hash join on their mapped pair with `risk <= score` as the
residual: no shuffle of the requests, no Python, and work per request bounded by the products
that share one of its categories.

Counts need no pair rows at all: the keyed catalogue is folded into one row per key holding the
matching risks, and the request counts them inside its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientscore.config import MAX_BROADCAST_ROWS


#: Products that a risk step of a large catalogue has on average, and steps at most.
RISKS_IN_STEP = 1000
MAX_RISK_STEPS = 100_000


def usable_products(products: DataFrame) -> DataFrame:
    """Products whose risk can ever pass the test (not NULL, not NaN)."""
    return products.where(F.col("risk").isNotNull() & ~F.isnan("risk")).select(
        "product_id", "income", "accumulation", F.col("risk").cast("float").alias("risk")
    )


class KeyedCatalogue:
    """The catalogue keyed by (income value or other, accumulation value or other).

    `incomes` and `accumulations` are the category values present in the catalogue; a request
    value outside them is mapped to NULL ("other"), which matches no product on that side.
    """

    def __init__(self, products: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS):
        cat = usable_products(products)
        values = cat.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("product_id").alias("n_ids"),
            F.sort_array(F.collect_set("income")).alias("i"),
            F.sort_array(F.collect_set("accumulation")).alias("a"),
        ).first()
        self.incomes = [int(v) for v in values["i"]]
        self.accumulations = [int(v) for v in values["a"]]
        self.has_repeats = values["n_ids"] < values["n"]
        # A product sits under at most |accumulations| + 1 keys through its income and
        # |incomes| + 1 through its accumulation: only a table of bounded size is broadcast.
        size = values["n"] * (len(self.incomes) + len(self.accumulations) + 2)
        self.is_small = size <= broadcast_rows
        self.steps = 1 if self.is_small else min(MAX_RISK_STEPS, size // RISKS_IN_STEP + 1)
        spark = products.sparkSession
        keys = spark.createDataFrame(
            [(i, a) for i in [*self.incomes, None] for a in [*self.accumulations, None]],
            "k_inc INT, k_acc INT",
        )
        by_income = keys.join(cat, keys["k_inc"] == cat["income"])
        by_accumulation = keys.join(
            cat,
            (keys["k_acc"] == cat["accumulation"]) & ~F.coalesce(keys["k_inc"] == cat["income"], F.lit(False)),
        )
        self.rows = by_income.unionByName(by_accumulation).select("k_inc", "k_acc", "product_id", "risk")

    def rows_once(self) -> DataFrame:
        """`rows` with each product once for a key, at its lowest risk if the catalogue lists it several times."""
        if not self.has_repeats:
            return self.rows
        return self.rows.groupBy("k_inc", "k_acc", "product_id").agg(F.min("risk").alias("risk"))

    def request_keys(self, df: DataFrame) -> DataFrame:
        """`df` plus the request's key (k_inc, k_acc); NULL categories read as 0."""
        inc = F.coalesce(F.col("income_investment"), F.lit(0)).cast("int")
        acc = F.coalesce(F.col("accumulation_investment"), F.lit(0)).cast("int")
        return df.withColumn("_k_inc", F.when(inc.isin(*self.incomes), inc)).withColumn(
            "_k_acc", F.when(acc.isin(*self.accumulations), acc)
        )

    def risk_step(self, risk: Column) -> Column:
        """Which of the catalogue's risk steps a risk or score lies in; a greater risk never has a smaller step."""
        last = F.lit(self.steps - 1)
        return F.least(F.greatest(F.floor(risk.cast("double") * self.steps), F.lit(0)), last).cast("int")

    def risk_lists(self) -> DataFrame:
        """For each key and risk step the different risks of its products with their numbers, and how many products lie below.

        A small catalogue has one step, and its few lists can be broadcast.
        """
        counts = self.rows.groupBy("k_inc", "k_acc", self.risk_step(F.col("risk")).alias("step"), "risk").agg(F.count(F.lit(1)).alias("n"))
        lists = counts.groupBy("k_inc", "k_acc", "step").agg(F.collect_list(F.struct("risk", "n")).alias("_risks"), F.sum("n").alias("n"))
        if self.steps > 1:
            steps = lists.select("k_inc", "k_acc").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(self.steps - 1))))
            lists = steps.unionByName(lists, allowMissingColumns=True).groupBy("k_inc", "k_acc", "step").agg(
                F.first("_risks", ignorenulls=True).alias("_risks"), F.sum("n").alias("n")
            )
        lower = Window.partitionBy("k_inc", "k_acc").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        lists = lists.select("k_inc", "k_acc", "step", "_risks", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("_below"))
        return F.broadcast(lists) if self.is_small else lists


def _key_match(req: DataFrame, keyed: DataFrame):
    return req["_k_inc"].eqNullSafe(keyed["k_inc"]) & req["_k_acc"].eqNullSafe(keyed["k_acc"])


def as_keyed(products: "DataFrame | KeyedCatalogue") -> KeyedCatalogue:
    """A keyed catalogue, built from the products table unless one is given."""
    return products if isinstance(products, KeyedCatalogue) else KeyedCatalogue(products)


def recommend_products(requests: DataFrame, products: "DataFrame | KeyedCatalogue", each_once: bool = False) -> DataFrame:
    """One row per matching (id, product_id) for requests with id, both categories and a score.

    With `each_once` that holds even if the catalogue lists a product several times.
    """
    kc = as_keyed(products)
    rows = kc.rows_once() if each_once else kc.rows
    req = kc.request_keys(
        requests.select(
            "id", "income_investment", "accumulation_investment", F.col("risk_propensity").cast("float").alias("_score")
        )
    )
    # Each request fans out to many pairs, so spread the (narrow) requests over the configured
    # shuffle parallelism first; a small input must not leave the fan-out to one or two tasks.
    spark = requests.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if kc.is_small:
        req = req.repartition(parts, "id")
        keyed = F.broadcast(rows)
        cond = _key_match(req, keyed) & (keyed["risk"] <= req["_score"])
    else:
        # There are few category pairs, so each is dealt out over as many salts as there are partitions.
        req = req.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        keyed = rows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        cond = _key_match(req, keyed) & (req["_salt"] == keyed["salt"]) & (keyed["risk"] <= req["_score"])
    return req.join(keyed, cond, "inner").select("id", "product_id")


def with_product_counts(requests: DataFrame, products: "DataFrame | KeyedCatalogue", out: str = "n_products") -> DataFrame:
    """`requests` (id, income_investment, accumulation_investment, risk_propensity, ...) plus a
    count of matching products, 0 when none; every request is kept."""
    kc = as_keyed(products)
    lists = kc.risk_lists()
    score = F.col("risk_propensity").cast("float")
    req = kc.request_keys(requests).withColumn("_step", kc.risk_step(score))
    joined = req.join(lists, _key_match(req, lists) & (req["_step"] == lists["step"]), "left")
    in_step = F.aggregate("_risks", F.lit(0).cast("bigint"), lambda a, r: a + F.when(r["risk"] <= score, r["n"]).otherwise(0))
    n = F.coalesce("_below", F.lit(0)) + F.coalesce(in_step, F.lit(0))
    return joined.withColumn(out, n.cast("bigint")).drop("_k_inc", "_k_acc", "k_inc", "k_acc", "_risks", "_below", "step", "_step")


def product_counts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """id and n_products for requests with id, both categories and a score."""
    return with_product_counts(
        requests.select("id", "income_investment", "accumulation_investment", "risk_propensity"), products
    ).select("id", "n_products")


def product_demand(requests: DataFrame, products: DataFrame, catalogue: KeyedCatalogue | None = None) -> DataFrame:
    """Per catalogue product, how many of the scored requests it is recommended to (0 when none).

    Requests are first counted by category pair and the greatest catalogue risk that their score
    reaches; a product then gets the requests of its pairs that reach its own risk or a greater one.
    """
    kc = catalogue or KeyedCatalogue(products)
    if not kc.is_small:
        demand = recommend_products(requests, kc).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_requests"))
        return _with_all_products(demand, products)
    lists = kc.risk_lists()
    req = kc.request_keys(requests)
    score = F.col("risk_propensity").cast("float")
    reached = F.array_max(F.filter(F.col("_risks")["risk"], lambda r: r <= score))
    counts = req.join(lists, _key_match(req, lists)).groupBy("k_inc", "k_acc", reached.alias("risk")).agg(F.count(F.lit(1)).alias("n"))
    rungs = kc.rows.withColumn("n", F.lit(0).cast("bigint")).unionByName(counts, allowMissingColumns=True)
    # The frame takes in rows of equal risk; requests that reach none have NULL and come last.
    at_least = Window.partitionBy("k_inc", "k_acc").orderBy(F.desc("risk"))
    demand = rungs.withColumn("n", F.sum("n").over(at_least)).where("product_id IS NOT NULL")
    demand = demand.groupBy("product_id").agg(F.sum("n").alias("n_requests"))
    return _with_all_products(demand, products)


def _with_all_products(demand: DataFrame, products: DataFrame) -> DataFrame:
    return products.select("product_id").join(demand, "product_id", "left").select(
        "product_id", F.coalesce("n_requests", F.lit(0).cast("bigint")).alias("n_requests")
    )


def newest_of_clients(scored: DataFrame) -> DataFrame:
    """The last created record of each client (of equally old ones that with the greatest id); no client, no row."""
    others = [c for c in scored.columns if c not in ("client_id", "created_at", "id")]
    newest = F.max(F.struct("created_at", "id", *others)).alias("_newest")
    return scored.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(newest).select("client_id", "_newest.*")


def product_shortlists(requests: DataFrame, products: DataFrame, k: int = 5, catalogue: KeyedCatalogue | None = None) -> DataFrame:
    """The `k` matching products of greatest risk for each request: client_id, rank, id, product_id, product_name, risk.

    Equal risks go by product_id. The products of a category pair are numbered from the lowest risk up.
    A request that n products match then takes those numbered n, n - 1 and so on, which a join by
    number finds without making the other pairs.
    """
    kc = catalogue or KeyedCatalogue(products)
    upward = Window.partitionBy("k_inc", "k_acc").orderBy("risk", F.desc("product_id"))
    numbered = kc.rows.withColumn("number", F.row_number().over(upward))
    named = numbered.join(products.select("product_id", "product_name"), "product_id")
    named = F.broadcast(named) if kc.is_small else named
    counted = kc.request_keys(with_product_counts(requests, kc)).where("n_products > 0")
    listed = counted.withColumn("rank", F.explode(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_products")).cast("int"))))
    listed = listed.withColumn("_number", F.col("n_products") - F.col("rank") + 1)
    joined = listed.join(named, _key_match(listed, named) & (listed["_number"] == named["number"]))
    return joined.select("client_id", "rank", "id", "product_id", "product_name", "risk")


def product_catalogue_issues(products: DataFrame) -> DataFrame:
    """One row per (product, issue) that makes it never or only partly match."""
    checks = [
        ("null_risk", F.col("risk").isNull() | F.isnan("risk")),
        ("risk_out_of_range", ~F.isnan("risk") & ((F.col("risk") < 0) | (F.col("risk") > 1))),
        ("null_income", F.col("income").isNull()),
        ("null_accumulation", F.col("accumulation").isNull()),
        ("bad_category", ~F.col("income").isin(0, 1) | ~F.col("accumulation").isin(0, 1)),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return products.select("product_id", F.explode(F.array_compact(issues)).alias("issue"))
