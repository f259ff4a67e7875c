"""The command line lists and runs jobs."""

from rsvpflow import cli


def test_lists_every_job(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "response_counts" in names and "rsvp_stream_app" in names and names == sorted(names)


def test_runs_a_job_to_parquet(spark, small, scratch):
    cli.main(["run", "top_groups_grid", "--tables", small, "--out", f"{scratch}/grid"])
    assert spark.read.parquet(f"{scratch}/grid").count() == 10


def test_application_writes_to_the_named_stores(spark, scratch, tmp_path, monkeypatch):
    started, appended = {}, []
    monkeypatch.setattr("rsvpflow.session.build_session", lambda master: spark)
    monkeypatch.setattr("rsvpflow.streaming.app.run_app", lambda source, paths, **options: started.update(options))
    monkeypatch.setattr(cli, "append_batch_jdbc", lambda batch, *rest: appended.append(rest))
    # Made-up login.
    (tmp_path / "login.json").write_text('{"user": "u"}')
    cli.main(["app", "--servers", "b:9092", "--topic", "t", "--root", scratch, "--documents", f"{scratch}/documents",
              "--jdbc-url", "jdbc:x", "--jdbc-table", "app.counts", "--jdbc-properties", str(tmp_path / "login.json")])
    batch = spark.range(2).selectExpr("id AS group_id", "3L AS batch_id")
    started["archive_writer"](batch, 3)
    started["changelog_writer"](batch, 3)
    assert spark.read.json(f"{scratch}/documents/batch_id=3").count() == 2
    assert appended == [(3, "jdbc:x", "app.counts", {"user": "u"})]

    started.clear()
    cli.main(["app", "--servers", "b:9092", "--topic", "t", "--root", scratch])
    assert started == {"share_counts": False}
