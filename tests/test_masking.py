"""Masked copies of the shop tables against the real ones."""

from collections import Counter

from millrace import jobs
from millrace.plans import masking
from tests.conftest import data_dir


def test_models_on_the_masked_copy_match_those_on_real_data(spark):
    root = data_dir("sf0.01")
    real, masked = jobs.dim_customers_job(spark, root).collect(), jobs.masked_dev_copy(spark, root, "made up for the test").collect()

    def rest(rows):
        return Counter((r.first_order_date, r.most_recent_order_date, r.number_of_orders, r.first_name is None, r.last_name is None) for r in rows)

    def repeats(rows):
        return Counter(Counter(r.customer_id for r in rows if r.customer_id is not None).values())

    assert rest(real) == rest(masked) and repeats(real) == repeats(masked)
    assert not {r.customer_id for r in real if r.customer_id is not None} & {r.customer_id for r in masked}


def test_masked_ids_are_a_keyed_permutation(spark):
    ids = [None, 0, 1, -1, 2, 2**63 - 1, -(2**63), 1 << 32, 5, 5]
    rows = spark.createDataFrame([(x,) for x in ids], "id long")
    one, same, other = ([r[0] for r in rows.select(masking.masked_id("id", key)).collect()] for key in ("a", "a", "b"))
    assert one == same and one != other
    assert one[0] is None and one[-1] == one[-2] and len(set(one)) == len(set(ids))


def test_names_say_nothing_about_the_stored_ones(spark):
    names = [(1, "Ann", None), (1, "BARTHOLOMEW", "x"), (None, None, "y")]  # made up
    got = masking.masked_customers(spark.createDataFrame(names, "id long, first_name string, last_name string"), "a").collect()
    assert got[0].first_name == got[1].first_name and got[0].last_name is None and got[2].first_name is None and got[2].last_name == "unknown"
