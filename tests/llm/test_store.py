from pathlib import Path

import pytest

from habitscope.llm import jaccard
from habitscope.llm.store import intermediate_tables, stored
from habitscope.session import checkpoint_root
from tests.llm.samples import corpus


def test_a_finished_run_leaves_only_its_result(spark, scratch):
    kept = stored(corpus(spark), "kept")
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "habitscope-llm"
    before = set(folder.iterdir())
    with intermediate_tables(spark):
        jaccard.near_duplicates(kept).write.parquet(f"{scratch}/found")
        assert set(folder.iterdir()) > before
    assert set(folder.iterdir()) == before
    assert spark.read.parquet(f"{scratch}/found").count() == kept.count() > 0


def test_a_failed_run_leaves_nothing(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "habitscope-llm"
    with pytest.raises(InterruptedError), intermediate_tables(spark):
        table = stored(corpus(spark), "lost")
        before = set(folder.iterdir())
        raise InterruptedError
    assert len(before - set(folder.iterdir())) == 1 and table.schema
