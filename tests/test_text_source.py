"""Raw text files read into a landed line table with exact byte offsets."""

from __future__ import annotations

from citysift.plans import cities
from citysift.sources import read_landed_text, read_text_lines


def _expected(paths):
    rows = []
    for path in paths:
        data = open(path, "rb").read()
        pieces = data.split(b"\n")
        if data.endswith(b"\n"):
            pieces = pieces[:-1]
        offset = 0
        for piece in pieces:
            rows.append((path, offset, piece.decode("utf-8")))
            offset += len(piece) + 1
    return sorted(rows)


def test_offsets_across_files_and_splits(spark, tmp_path):
    # Made-up delivery files: a header, CRLF endings, an empty line, accents, no final line break,
    # and one file large enough to be read as many splits.
    folder = tmp_path / "incoming"
    folder.mkdir()
    files = {
        "a.csv": "Country,City,AccentCity,Region,Population,Latitude,Longitude\naa,oak,Oak,01,10,1.0,2.0\r\n\nbb,éa,Éa,02,,3,4\n",
        "b.csv": "aa,elm,Elm,01,7,5.0,6.0\ncc,fir,Fir,03,-2,7,8",
        "c.csv": "".join(f"dd,city{i},Cité{i},0{i % 9},{i},{i}.5,{i}.25\n" for i in range(3000)),
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_landed_text(spark, str(folder))
        rows = lines.collect()
        splits = read_text_lines(spark, str(folder)).filter("file_name like '%c.csv'").select("split_start").distinct()
        assert splits.count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r["file_name"].replace("file:", ""), r["byte_offset"], r["value"]) for r in rows)
    assert got == _expected([str(folder / n) for n in files])
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_jobs_run_on_landed_text(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "x.csv").write_text(
        "Country,City,AccentCity,Region,Population,Latitude,Longitude\naa,oak,Oak,01,10,1.0,2.0\naa,oak,Oak,01,12,1.0,2.0\n",
        encoding="utf-8",
    )
    tables = tmp_path / "tables"
    read_landed_text(spark, str(folder)).write.parquet(str(tables / "city_file_lines.parquet"))
    got = [tuple(r) for r in cities.clean_city_population(spark, str(tables)).collect()]
    assert got == [("oak", "1.0", "2.0", 12)]


def test_union_of_text_files_keeps_line_boundaries(spark, tmp_path):
    from citysift.sources import union_text_files

    (tmp_path / "first.txt").write_bytes(b"a\nb")
    (tmp_path / "second.txt").write_bytes(b"b\nc\n")
    paths = [str(tmp_path / "first.txt"), str(tmp_path / "second.txt"), str(tmp_path / "first.txt")]
    rows = sorted(tuple(r) for r in union_text_files(spark, paths).collect())
    assert rows == [(0, 0, "a"), (0, 2, "b"), (1, 0, "b"), (1, 2, "c"), (2, 0, "a"), (2, 2, "b")]


def test_union_of_many_files_is_one_scan(spark, tmp_path):
    from citysift.sources import union_text_files

    folder = tmp_path / "words of é%"
    folder.mkdir()
    for i in range(30):
        (folder / f"{i:02} é.txt").write_text(f"w{i}\n\n", encoding="utf-8")
    listed = [str(folder / f"{i:02} é.txt") for i in (7, 3, 7)] + [str(folder)]
    merged = union_text_files(spark, listed)
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows[:6] == [(0, 0, "w7"), (0, 3, ""), (1, 0, "w3"), (1, 3, ""), (2, 0, "w7"), (2, 3, "")]
    assert sorted(v for i, _, v in rows if i == 3) == sorted([*[f"w{i}" for i in range(30)], *[""] * 30])
    longer = union_text_files(spark, listed * 20)

    def scans(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    assert scans(longer) == scans(merged)


def test_later_landings_get_later_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one\ntwo\n", encoding="utf-8")
    first = [r["line_id"] for r in read_landed_text(spark, str(tmp_path / "a.csv")).collect()]
    second = [r["line_id"] for r in read_landed_text(spark, str(tmp_path / "a.csv"), last_id=max(first)).collect()]
    assert min(second) > max(first)
