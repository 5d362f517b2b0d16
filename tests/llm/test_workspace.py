from pathlib import Path
from urllib.parse import urlparse

import pytest

from wardlake.llm import workspace
from wardlake.llm.workspace import Workspace, broadcast_if_small
from wardlake.session import get_checkpoint_dir


def test_deletes_intermediate_files_and_preserves_results_and_session_config(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark) as ws:
        intermediate_df = ws.store(spark.range(3))
        result_df = ws.keep(intermediate_df)
        files = [Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()]
        assert all(
            get_checkpoint_dir(spark) in uri for uri in intermediate_df.inputFiles()
        )
        assert all(map(Path.exists, files)) and spark.conf.getAll == original_conf
    assert not any(map(Path.exists, files))
    assert result_df.count() == 3 and result_df.sparkSession is spark


@pytest.mark.parametrize(("limit", "broadcast"), [(12, True), (11, False)])
def test_array_elements_count_towards_broadcast_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ENTRIES", limit)
    df = spark.range(3).selectExpr("id", "array(1, 2, 3) AS three")
    assert (broadcast_if_small(df) is not df) == broadcast
