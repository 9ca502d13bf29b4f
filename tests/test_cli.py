"""The command-line runner writes a job's result and refuses to overwrite."""

import pytest

from harvestlake.__main__ import main


def test_cli_writes_result_once(spark, sf0001, scratch):
    out = f"{scratch}/labels"
    main(["unparsed_labels", sf0001, out])
    assert spark.read.parquet(out).columns == ["label", "lines", "items_total"]
    with pytest.raises(Exception):
        main(["unparsed_labels", sf0001, out])


def test_options_reach_the_job(spark, sf0001, scratch):
    from harvestlake.__main__ import main

    main(["latest_messages", sf0001, f"{scratch}/latest", "--option", "n=1"])
    found = spark.read.parquet(f"{scratch}/latest")
    assert found.count() == found.select("mailbox").distinct().count() > 0
