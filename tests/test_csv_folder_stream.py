"""CSV files that land in a folder while the job runs, and both ways to escape quotes.

All offers here are made up for the tests.
"""

from __future__ import annotations

import time

from offertally.plans.csv_jobs import ingest_files
from offertally.streaming.csv_folder_stream import CsvFolderBatch, start_csv_folder_stream

HEADER = "Price,LivingArea,District,Type\n"


def land(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / f".{name}").write_text(text)
    (folder / f".{name}").rename(folder / name)


def wait_for(condition):
    end = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.2)


def test_lines_are_written_while_files_arrive(spark, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "job")
    land(folder, "a.csv", HEADER + '100000,50,Faro,House\n300000,100,"Faro, old",Flat\n10,5,Faro,House\n')
    job = CsvFolderBatch(root)
    query = start_csv_folder_stream(spark, str(folder), job, trigger_seconds=1)
    wait_for(lambda: job.committed(spark) is not None)
    assert query.isActive
    first = {(r.batch_id, r.line) for r in job.text_lines(spark).collect()}
    assert first == {(0, "Faro,House,100000.0,50.0,2000.0,1"), (0, "Faro, old,Flat,300000.0,100.0,3000.0,1")}

    land(folder, "bad.csv", HEADER + "9000000,50,Faro,House\nmany,50,Faro,House\n")
    land(folder, "b.csv", HEADER.upper() + "\r\n200000,50,Faro,House\r\n")
    wait_for(lambda: job.checks(spark).count() == 3)
    query.stop()
    land(folder, "c.csv", "District,Type,Price,LivingArea\nFaro,House,300000,50\n")
    again = CsvFolderBatch(root)
    start_csv_folder_stream(spark, str(folder), again, trigger_seconds=None).awaitTermination()

    last = {(r.district, r.type): r.line for r in again.latest_lines(spark).collect()}
    assert last == {("Faro", "House"): "Faro,House,200000.0,50.0,4000.0,3",
                    ("Faro, old", "Flat"): "Faro, old,Flat,300000.0,100.0,3000.0,1"}
    assert again.text_lines(spark).where("line like 'Faro, old%'").count() == 1
    checks = {r.file_name.rsplit("/", 1)[1]: (r.accepted, r.bad_cells) for r in again.checks(spark).collect()}
    assert checks == {"a.csv": (True, 0), "b.csv": (True, 0), "bad.csv": (False, 1), "c.csv": (True, 0)}


def test_a_repeated_refresh_adds_nothing(spark, tmp_path):
    land(tmp_path / "in", "a.csv", HEADER + "100000,50,Faro,House\n")
    job = CsvFolderBatch(str(tmp_path / "job"))
    write = job._write_text

    def fail(*_):
        write(*_)
        raise RuntimeError("lost")

    job._write_text = fail
    try:
        start_csv_folder_stream(spark, str(tmp_path / "in"), job, trigger_seconds=None).awaitTermination()
    except Exception as error:
        assert "lost" in str(error)
    job._write_text = write
    start_csv_folder_stream(spark, str(tmp_path / "in"), job, trigger_seconds=None).awaitTermination()
    assert [r.line for r in job.text_lines(spark).collect()] == ["Faro,House,100000.0,50.0,2000.0,1"]


def test_both_escapes_in_one_file(spark, tmp_path):
    land(tmp_path / "in", "a.csv", HEADER + r'''"1","2","the \"old\" town","a ""b"" \\"
"3","4","x\\","y\"
, ""z"
"5","6","one cell more","y","z"
"7","8","C:\new","\\\""
''')
    rows = ingest_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("record_no").collect()
    assert [(r.record_no, r.price, r.district, r.type) for r in rows] == [
        (1, 1.0, 'the "old" town', 'a "b" \\'), (2, 3.0, "x\\", 'y"\n, "z'), (4, 7.0, "C:\\new", '\\"')]
    assert [r.record_no for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [3]
