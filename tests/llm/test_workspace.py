import os
from urllib.parse import urlparse

import numpy as np

from gridtide.llm import workspace
from gridtide.llm.workspace import (
    Workspace,
    materialize_result,
    map_arrays,
    save_arrays,
)


def test_exit_deletes_temp_tables_and_preserves_materialized_results(spark):
    with Workspace(spark) as ws:
        temp_df = ws.table(spark.range(5))
        result_df = materialize_result(temp_df)
        files = temp_df.inputFiles()
    assert files and not any(os.path.exists(urlparse(file).path) for file in files)
    assert result_df.count() == 5


def test_arrays_are_memory_mapped_with_read_fallback(tmp_path, monkeypatch):
    location = save_arrays(str(tmp_path), numbers=np.arange(9, dtype=np.uint16))
    memory_mapped = map_arrays(location)["numbers"]
    monkeypatch.setattr(workspace, "is_mounted", lambda location: False)
    for array in (memory_mapped, map_arrays(location)["numbers"]):
        assert array.tolist() == list(range(9)) and not array.flags.owndata
