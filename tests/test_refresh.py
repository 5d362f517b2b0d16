from tests.rows import assert_rows, at
from wardlake.operators.frames import create_local_df
from wardlake.plans.refresh import LIVE_SOFA, refresh_scores, find_score_changes


def test_late_arriving_reading_updates_only_affected_hours(spark, lake):
    def make_readings_df(*rows):
        schema = "subject_id bigint, charttime timestamp_ntz, concept_name string, value double"
        return create_local_df(spark, rows, schema)

    on_time_df = make_readings_df(
        (1, at(0), "platelets", 200),
        (1, at(2000), "gcs_total", 15),
        (1, at(2001), "platelets", 200),
        (2, at(0), "platelets", 200),
        (3, at(0), "platelets", 10),
    )
    late_df = make_readings_df((1, at(1), "platelets", 10), (2, at(0), "platelets", 10))
    scores_table = lake.table(LIVE_SOFA)
    refresh_scores(scores_table, on_time_df, on_time_df)
    before_df = scores_table.read()
    for _ in range(2):
        refresh_scores(scores_table, on_time_df.union(late_df), late_df)

    assert_rows(
        find_score_changes(before_df, scores_table.read()),
        [
            (1, at(1), "inserted", None, 4),
            (1, at(2000), "updated", 0, 4),
            (2, at(0), "updated", 0, 1),
        ],
    )
    assert [
        spark.read.parquet(path).count() for path in scores_table.live_folders()
    ] == [5, 3]
