"""Every query that has a SQL statement of its result returns the same rows as that statement,
on the regular tables and on the small copy with nulls, repeats and repeated keys."""

import pytest
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


from kerbside.plans import customers as customer_plans

CUSTOMER_CASES = {
    "valued_transactions": (customer_plans.valued_transactions, customer_plans.VALUED_TRANSACTIONS_SQL),
    "vehicle_segments": (customer_plans.vehicle_segments, customer_plans.VEHICLE_SEGMENTS_SQL),
    "customer_vehicle_profile": (customer_plans.customer_vehicle_profile, customer_plans.CUSTOMER_VEHICLE_PROFILE_SQL),
    "customer_lot_value_segments": (
        customer_plans.customer_lot_value_segments,
        customer_plans.CUSTOMER_LOT_VALUE_SEGMENTS_SQL,
    ),
    "loyal_plate_worklist": (customer_plans.loyal_plate_worklist, customer_plans.LOYAL_PLATE_WORKLIST_SQL),
    "unvalued_customer_plates": (customer_plans.unvalued_customer_plates, customer_plans.UNVALUED_CUSTOMER_PLATES_SQL),
    "customer_plate_groups": (customer_plans.customer_plate_groups, customer_plans.CUSTOMER_PLATE_GROUPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CUSTOMER_CASES))
def test_customer_queries_match_sql(spark, name, scale):
    query, sql = CUSTOMER_CASES[name]
    root = data_dir(scale)
    assert assert_same_rows(query(spark, root), root, sql) >= 0
