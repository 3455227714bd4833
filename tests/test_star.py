"""Star schema loads produce the same rows regardless of batching or retries, and surrogate keys stay stable."""

import pytest

from tests.builders import april, list_part_files, make_dataframe, table
from tests.comparison import assert_matches_sql, assert_rows_equal
from viewmart.plans import star as star_module
from viewmart.plans.star import StarSchema
from viewmart.queries import warehouse


@pytest.mark.parametrize("data", ["small", "awkward"], indirect=True)
def test_archive_load_assigns_one_surrogate_key_per_natural_key(spark, data):
    star_df = warehouse.load_star_schema(spark, data)
    assert_matches_sql(
        star_df.drop("contract_key", "app_key"), warehouse.STAR_ROWS_SQL, data
    )
    for key_columns in (("Contract", "contract_key"), ("AppName", "app_key")):
        natural_keys, surrogate_keys = zip(
            *star_df.select(*key_columns).distinct().collect()
        )
        assert (
            len(set(natural_keys))
            == len(set(surrogate_keys) - {None})
            == len(surrogate_keys)
        )


def test_incremental_load_retry_preserves_keys_and_other_partitions(
    spark, tmp_path, stopped_at
):
    star = StarSchema(spark, str(tmp_path))
    empty_subscribers_df = table(spark, "subscribers", [])
    star.load(
        make_dataframe(
            spark,
            [
                ("A", "FIMS", 5, april(1)),
                (None, None, None, april(1)),
                ("B", "", 1, april(2)),
            ],
        ),
        empty_subscribers_df,
    )
    initial_keys = set(star.contracts.read()["Contract", "contract_key"].collect())
    first_day_files = list_part_files(tmp_path / "facts" / "Date=2022-04-01")

    subscribers_df = table(
        spark,
        "subscribers",
        [(name, "north", "basic", None, None, None) for name in ("A", "idle")],
    )
    second_day_df = make_dataframe(spark, [("a", "FIMS", 2, april(2))] * 2)
    with stopped_at(star_module, "replace_partitions"):
        star.load(second_day_df, subscribers_df)
    star.load(second_day_df, subscribers_df)

    final_keys = set(star.contracts.read()["Contract", "contract_key"].collect())
    assert (
        initial_keys < final_keys
        and len({key for _, key in final_keys}) == 5
        and first_day_files <= list_part_files(tmp_path)
    )
    assert_rows_equal(
        star.rows().drop("contract_key", "app_key"),
        [
            (april(1), "A", "FIMS", True, "north", "basic", "Phim ảnh", 1, 5),
            (april(1), None, None, False, None, None, "Khác", 1, 0),
            (april(2), "a", "FIMS", False, None, None, "Phim ảnh", 2, 4),
        ],
    )
    star.apps.commit(star.apps.read().dropna())
    with pytest.raises(ValueError, match="app_key .* has 0 members"):
        star.check(star.facts())
