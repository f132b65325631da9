"""Test the CLI against a small deployment, using synthetic pages and dummy credentials."""

import json
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import (
    make_ad,
    make_timestamp,
    day,
    create_df,
    make_listing,
    make_load_record,
    make_epoch_ms,
    make_sighting,
)
from wardbook import jobs
from wardbook.catalog import all_jobs, all_queries
from wardbook.cli import main
from wardbook.deployment import TABLE_SCHEMAS, Deployment
from wardbook.sources.database import in_memory_database_options


@pytest.fixture
def site(spark, tmp_path, monkeypatch) -> Deployment:
    monkeypatch.setenv("WAREHOUSE_URL", in_memory_database_options(spark)["url"])
    (tmp_path / "site.toml").write_text(f"""
        work_folder = "{tmp_path}/work"
        rules.source = "trial"
        crawl.skip_old_pages = true
        [tables]
        listing_pages.landing = "{tmp_path}/landing"
        raw_listings = {{ path = "{tmp_path}/raw", by_day = true }}
        ad_sightings.path = "{tmp_path}/sightings"
        districts = {{ format = "csv", path = "{tmp_path}/districts", header = true }}
        warehouse_loads.url = "${{WAREHOUSE_URL}}"
        ward_info.url = "${{WAREHOUSE_URL}}"
        house_export = {{ url = "${{WAREHOUSE_URL}}", dbtable = "house" }}
    """)
    deployment = Deployment.from_file(spark, str(tmp_path / "site.toml"))
    seed_data = {
        "raw_listings": [
            make_listing(list_time=day(day_number)) for day_number in (1, 2, 2)
        ],
        "ad_sightings": [
            make_sighting(1, make_timestamp(4), ad_id=9),
            make_sighting(2, make_timestamp(5), ad_id=9, price=1e9),
        ],
        "districts": [
            {
                "area_v2": 102,
                "area_name": "Quận Hai",
                "region_v2": 100,
                "region_name": "Tỉnh",
            }
        ],
        "warehouse_loads": [make_load_record(day(2))],
        "ward_info": [{"area_v2": 102, "ward": 7, "ward_name": "Bảy"}],
    }
    for name, rows in seed_data.items():
        table = deployment.table(name)
        table.append(create_df(spark, table.schema, rows))
    partition_dir = tmp_path / "landing/crawl_id=1/region_v2=100/area_v2=102/page_no=1"
    partition_dir.mkdir(parents=True)
    ads = [
        make_ad(ad_id=2, list_time=make_epoch_ms(2)),
        make_ad(ad_id=3, list_time=make_epoch_ms(3), ward=8),
        None,
    ]
    (partition_dir / "1.json").write_text(json.dumps({"total": 2, "ads": ads}))
    return deployment


@pytest.fixture
def run(site, tmp_path, capsys):
    """Provide a function that runs a job through the CLI and returns the metrics it prints."""

    def run_job(job: str) -> dict:
        main(["run", job, str(tmp_path / "site.toml")])
        metrics = json.loads(capsys.readouterr().out)
        assert metrics.pop("job") == job and metrics.pop("seconds") >= 0
        return metrics

    return run_job


def test_warehouse_jobs_end_to_end(spark, site, run):
    assert not run("gate")["has_new"]
    assert run("daily") == {
        "raw_mark": "2024-03-03",
        "warehouse_mark": "2024-03-02",
        "loaded": True,
    }
    assert_rows_equal(
        site.table("house").read().select("ad_id", "sources"),
        [(1, "trial"), (3, "trial")],
    )
    assert run("crawl_load") == {"after": "2024-03-03"}
    assert [run("append_history"), run("append_history")] == [
        {"appended": 3},
        {"appended": 0},
    ]
    assert not run("warehouse_load")["loaded"]
    assert run("backfill") == {"gaps": 1}
    assert (
        run("refresh")
        == run("export")
        == run("summarise")
        == run("publish_star")
        == {"last_day": "2024-03-03"}
    )
    assert run("compact") == {"rows_before": 4, "rows_after": 3}
    assert run("compact") == {"rows_before": 1, "rows_after": 1}
    assert run("audit") == {"stale_days": []}
    raw = site.table("raw_listings")
    raw.append(create_df(spark, raw.schema, [make_listing(ad_id=4)]))
    assert run("repair") == {"stale_days": ["2024-03-01"]}
    assert run("repair") == {"stale_days": []}
    assert_rows_equal(
        site.table("house").read_days([day(1)]).select("ad_id"), [(1,), (4,)]
    )


@pytest.mark.parametrize("job", ["refresh", "extend", "warehouse_load"])
def test_gate_reports_no_new_data_after_load(run, job):
    run("crawl_load")
    assert run("gate")["has_new"]
    run(job)
    assert not run("gate")["has_new"]


def test_validation_and_merge_jobs(run):
    assert run("check_pages") == {"quarantined": {"not_object": 1}}
    assert run("late_ads_load") == {"appended": 2}
    assert run("check_rows") == {"broken_rules": {"unknown_ward": 1}}
    assert run("merge_wards") == {"wards": {"kept": 1, "inserted": 1}}
    assert run("merge_listings") == {"ads": {"kept": 3, "inserted": 1}}


def test_streaming_jobs_process_backlog_only_once(run):
    for job in [name for name in all_jobs() if name.startswith("stream_")]:
        assert [run(job), run(job)] == [{"last_batch": 0}, {"last_batch": None}], job


def test_training_saves_report_and_rows_for_each_model(spark, run):
    metrics = run("train")
    for name in jobs.MODELS:
        assert spark.read.parquet(f"{metrics['folder']}/{name}/rows").columns
        with open(f"{metrics['folder']}/{name}/report.json") as report:
            assert json.load(report) == metrics[name]


def test_query_command_shows_or_writes_results(spark, awkward_data, tmp_path, capsys):
    main(["query", "analysis_newest_preview", awkward_data, "--rows", "2"])
    assert (
        "average_price: double" in (output := capsys.readouterr().out)
        and "only showing top 2 rows" in output
    )
    main(
        [
            "query",
            "analysis_newest_preview",
            awkward_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_list_command_describes_every_job_and_query(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert list(dict(entries)) == [*all_jobs(), *all_queries()]


def test_query_guide_matches_docstring_summaries():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in all_queries().items():
        assert f"### {name}\n\n{query.__doc__.splitlines()[0]}\n" in guide


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ('tables.raw.path = "x"', "unknown tables"),
        ('time_zone = "UTC"', "unknown settings"),
        ("rules.drop_nulls = true", "unknown rules"),
        ("", r"no \[tables.raw_listings\]"),
        ("tables.raw_listings.by_day = true", "needs a path"),
        ('tables.raw_listings.url = "${UNSET_IN_THIS_TEST}"', "UNSET_IN_THIS_TEST"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, tmp_path, settings, complaint):
    (tmp_path / "site.toml").write_text(f'work_folder = "{tmp_path}"\n{settings}')
    with pytest.raises(ValueError, match=complaint):
        main(["run", "gate", str(tmp_path / "site.toml")])


def test_example_config_covers_every_table(spark, monkeypatch):
    for env_var in (
        "WAREHOUSE_USER",
        "WAREHOUSE_PASSWORD",
        "REPORTS_USER",
        "REPORTS_PASSWORD",
    ):
        monkeypatch.setenv(env_var, "made-up")
    deployment = Deployment.from_file(
        spark, str(Path(__file__).parents[1] / "deployment.example.toml")
    )
    assert all(map(deployment.table, TABLE_SCHEMAS))


def test_string_representations_omit_password(spark):
    deployment = Deployment(
        spark,
        "work",
        {"house": {"url": "jdbc:derby:memory:x", "password": "made-up-secret"}},
    )
    assert "made-up-secret" not in f"{deployment} {deployment.warehouse}"
