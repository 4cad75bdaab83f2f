"""Product matching rules, pairs and counts."""

from clientscore.operators import recommend as REC

PRODUCTS = [(1, "a", 1, 0, 0.25), (2, "b", 0, 1, 0.5), (3, "c", 1, 1, 0.125), (4, "d", 0, 0, 0.75),
            (5, "e", None, 0, 0.125), (6, "f", 1, 0, None), (7, "g", 0, 0, float("nan"))]
PSCHEMA = "product_id BIGINT, product_name STRING, income INT, accumulation INT, risk FLOAT"
RSCHEMA = "id BIGINT, income_investment INT, accumulation_investment INT, risk_propensity FLOAT"


def test_matching_cases(spark):
    products = spark.createDataFrame(PRODUCTS, PSCHEMA)
    reqs = spark.createDataFrame(
        [(1, 1, 0, 0.5), (2, 0, 0, 0.5), (3, 1, 1, 0.25), (4, 0, 1, 0.05), (5, 1, 1, 0.342), (6, None, None, 0.5), (7, 5, 9, 1.0)],
        RSCHEMA,
    )
    pairs = {}
    for r in REC.recommend_products(reqs, products).collect():
        pairs.setdefault(r["id"], set()).add(r["product_id"])
    assert pairs == {1: {1, 3, 5}, 2: {1, 2, 5}, 3: {1, 3}, 5: {1, 3}, 6: {1, 2, 5}}
    counts = {r["id"]: r["n_products"] for r in REC.product_counts(reqs, products).collect()}
    assert counts == {1: 3, 2: 3, 3: 2, 4: 0, 5: 2, 6: 3, 7: 0}


def test_a_product_listed_twice_gives_one_pair(spark):
    products = spark.createDataFrame(PRODUCTS + [(1, "a", 1, 0, 0.75), (2, "b", 0, 1, 0.125)], PSCHEMA)
    reqs = spark.createDataFrame([(1, 1, 0, 0.25), (2, 0, 1, 0.25), (3, 1, 0, 0.9)], RSCHEMA)
    for catalogue in (REC.KeyedCatalogue(products), REC.KeyedCatalogue(products, broadcast_rows=1)):
        pairs = REC.recommend_products(reqs, catalogue, each_once=True)
        assert sorted(map(tuple, pairs.collect())) == [(1, 1), (1, 3), (1, 5), (2, 2), (2, 3), (3, 1), (3, 3), (3, 4), (3, 5)]


def test_demand_counts_the_pairs(spark):
    products = spark.createDataFrame(PRODUCTS + [(8, "h", 1, 1, 0.25)], PSCHEMA)
    reqs = spark.createDataFrame([(i, [0, 1, 5, None][i % 4], i // 4 % 3, i / 48) for i in range(48)], RSCHEMA)
    pairs = {r["product_id"]: r["count"] for r in REC.recommend_products(reqs, products).groupBy("product_id").count().collect()}
    demand = {r["product_id"]: r["n_requests"] for r in REC.product_demand(reqs, products).collect()}
    assert demand == {i: pairs.get(i, 0) for i in range(1, 9)} and len(pairs) == 6


def test_higher_score_never_loses_a_product(spark):
    products = spark.createDataFrame(PRODUCTS, PSCHEMA)
    reqs = spark.createDataFrame([(i, 1, 0, i / 10) for i in range(11)], RSCHEMA)
    counts = [r["n_products"] for r in REC.product_counts(reqs, products).orderBy("id").collect()]
    assert counts == sorted(counts)


def test_catalogue_issues(spark):
    products = spark.createDataFrame(PRODUCTS + [(8, None, 2, None, 1.5)], PSCHEMA)
    got = {(r["product_id"], r["issue"]) for r in REC.product_catalogue_issues(products).collect()}
    assert got == {(5, "null_income"), (6, "null_risk"), (7, "null_risk"), (8, "risk_out_of_range"),
                   (8, "null_accumulation"), (8, "bad_category")}


def test_catalogue_is_broadcast(spark):
    products = spark.createDataFrame(PRODUCTS, PSCHEMA)
    reqs = spark.createDataFrame([(1, 1, 0, 0.5)], RSCHEMA)
    plan = REC.recommend_products(reqs, products)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
