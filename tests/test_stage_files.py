"""Loading real CSV files from a stage folder. The files are made up for the test."""

import subprocess
from pathlib import Path

from tidewater.plans import sessions
from tidewater.sinks import TableStore
from tidewater.workspace import new_run_folder


def scratch() -> str:
    return subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_stage_load_all_or_nothing_and_once(spark):
    stage = Path(scratch()) / "stage"
    write(stage / "user_session_channel/d1/batch_1.csv",
          'userId,sessionId,channel\n1,s1,"Paid, ""promo"""\n2,s2,\n3,s3,Organic \n')
    write(stage / "user_session_channel/d1/batch_2.csv", "userId,sessionId,channel\n4,s4,x\nzz,s5,y\n")
    write(stage / "session_timestamp/d1/batch_3.csv", 'sessionId,ts\n"s1","2026-01-01 10:00:00.250"\ns2,\n')
    write(stage / "session_timestamp/d1/batch_4.csv", "sessionId,ts\ns9\n")
    store = TableStore(spark, new_run_folder(spark, "stage_test"), fresh=True)
    first = sessions.load_stage_files(store, str(stage))
    channels = sorted(tuple(r) for r in first.tables["user_session_channel"].collect())
    assert channels == [(1, "s1", 'Paid, "promo"'), (2, "s2", None), (3, "s3", "Organic ")]
    times = sorted(r.sessionid for r in first.tables["session_timestamp"].collect())
    assert times == ["s1", "s2"]
    failed = sorted(Path(r.file_path).name for r in first.failed.collect())
    assert failed == ["batch_2.csv", "batch_4.csv"]
    again = sessions.load_stage_files(store, str(stage))
    assert again.loaded.count() == 0
    assert again.tables["user_session_channel"].count() == 3
    assert sorted(Path(r.file_path).name for r in again.failed.collect()) == ["batch_2.csv", "batch_4.csv"]
    write(stage / "user_session_channel/d1/batch_2.csv", "userId,sessionId,channel\n4,s4,x\n5,s5,y\n")
    write(stage / "session_timestamp/d 1/batch_[5]{a}.csv", "sessionId,ts\ns5,2026-01-01 10:00:00\n")
    corrected = sessions.load_stage_files(store, str(stage))
    assert sorted(r.sessionid for r in corrected.loaded.collect()) == ["s4", "s5", "s5"]
