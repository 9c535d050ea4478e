"""Plain-Python reading of the log tree, line by line, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

PATH = re.compile(r"^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=([0-9]+)\.log$")
HEADER = re.compile(r"^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})\+0000\] \{([^:}]*):(\d+)\} (\w+) - (.*)$")


def lines(body: str) -> list[str]:
    if body == "":
        return []
    pieces = body.replace("\r\n", "\n").split("\n")
    if pieces and pieces[-1] == "" and body.replace("\r\n", "\n").endswith("\n"):
        pieces = pieces[:-1]
    return pieces


def stamp(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def files(root: str):
    table = pq.read_table(f"{root}/task_logs.parquet").to_pylist()
    for row in table:
        m = PATH.match(row["path"])
        if m:
            yield (m.group(1), m.group(2), m.group(3), int(m.group(4))), lines(row["body"])


def records(root: str) -> list[tuple]:
    out = []
    for key, ls in files(root):
        recs = []
        for ln in ls:
            h = HEADER.match(ln)
            if h:
                recs.append([stamp(h.group(1)), h.group(2), int(h.group(3)), h.group(4), h.group(5)])
            elif recs:
                recs[-1][4] += "\n" + ln
        out += [key + (i + 1, *r) for i, r in enumerate(recs)]
    return out


def facts(root: str) -> list[tuple]:
    out = []
    by_key: dict = {}
    for r in records(root):
        by_key.setdefault(r[:4], []).append(r)
    for key, recs in by_key.items():
        msgs = [r[9].split("\n")[0] for r in recs]

        def find(pattern, group, last=False):
            hits = [re.match(pattern, m) for m in msgs]
            hits = [h for h in hits if h]
            if not hits:
                return None
            return (hits[-1] if last else hits[0]).group(group)

        run_id = key[1]
        run_type = run_id.split("__", 1)[0] if "__" in run_id else None
        logical = None
        if "__" in run_id:
            try:
                logical = dt.datetime.fromisoformat(run_id.split("__")[-1]).astimezone(dt.timezone.utc) \
                    .replace(tzinfo=None)
            except ValueError:
                logical = None
        planned = find(r"Starting attempt (\d+) of (\d+)", 2)
        code = find(r"Task exited with return code (-?\d+)", 1, last=True)
        out.append(key + (int(planned) if planned else None, run_type, logical,
                          find(r"Executing <Task\(([^)]*)\): [^>]*> on (.*)", 1),
                          find(r".*?on host (\S+)", 1), recs[0][5], recs[-1][5],
                          find(r"Marking task as ([A-Z_]+)\.", 1, last=True), int(code) if code else None))
    return out
