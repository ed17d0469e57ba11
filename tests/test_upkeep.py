"""Rating changes by a dump, against SQL and when the dump is folded in again."""

from __future__ import annotations

import tempfile

import pytest

from reviewlake.plans import upkeep
from reviewlake.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rating_changes_match_sql(spark, tables):
    d = data_dir(tables)
    assert assert_same(upkeep.dump_rating_changes_job(spark, d), upkeep.DUMP_RATING_CHANGES_SQL, d) > 0


def test_a_dump_folded_in_twice_changes_nothing(spark):
    d, folder = data_dir("odd"), f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/first"
    upkeep.dump_rating_changes_job(spark, d, folder)
    for name in ("dump_lines", "dump_files"):
        read_table(spark, d, name).write.parquet(f"{folder}/{name}.parquet")
    assert upkeep.dump_rating_changes_job(spark, folder).count() == 0
