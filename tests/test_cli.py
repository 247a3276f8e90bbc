"""The command line publishes reports and shows one."""

import os

from apilens.__main__ import main
from apilens.plans.publish import read_published
from helpers import data_dir


def test_publish_and_show(spark, scratch, capsys):
    reports_root = os.path.join(scratch, "reports")
    main(["publish", "--tables", data_dir("sf0.001"), "--reports", reports_root,
          "--names", "total_requests,daily_task_count"])
    assert read_published(spark, reports_root, "total_requests").count() == 1
    assert read_published(spark, reports_root, "daily_task_count").count() > 0
    main(["show", "--tables", data_dir("sf0.001"), "--report", "status_breakdown"])
    assert "status_200" in capsys.readouterr().out


def test_enrich_creates_and_grows_the_store(spark, scratch, capsys):
    geo_root = os.path.join(scratch, "geo")
    main(["enrich", "--tables", data_dir("sf0.001"), "--geo", geo_root])
    first = capsys.readouterr().out
    main(["enrich", "--tables", data_dir("sf0.001"), "--geo", geo_root])
    assert "cities added" in first and "cities added: 0" in capsys.readouterr().out
