"""Patients are matched by name however it is written."""

import unicodedata

from eventide.plans.patients import patient_admissions_job
from eventide.session import run_folder

SPACES = {*map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])}


def plain_key(name):
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    if text.count(",") == 1:
        text = " ".join(reversed(text.split(",")))
    spaced = "".join(" " if c in SPACES else c for c in text)
    return " ".join(part for part in spaced.split(" ") if part)


def test_matches_of_made_up_patients(spark):
    tables = run_folder(spark, "test_names")
    patients = ["Ashby, Bea", " BEA\u3000ashby ", "Zoë Straße", "ZOË STRASSE", "Zoe Strasse", "a, b, c", "", " , ", None, "Nobody"]
    lines = [("1,bea ashby,30,5000"), ('2,"ASHBY,  Bea",31,3000'), ("3,zoë strasse,20,7000"), ("3,zoë strasse,20,7000"), ("4,Bea Ashby,x,1")]
    spark.createDataFrame([(1, n, 1) for n in patients], "batch_id long, patient_name string, age long").write.parquet(f"{tables}/patient_batches.parquet")
    rows = [("f", i, value) for i, value in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{tables}/admission_lines.parquet")
    got = {tuple(r) for r in patient_admissions_job(spark, tables).collect()}
    assert got == {
        ("bea ashby", 2, 3000, 5000),
        ("zoë strasse", 2, 7000, 7000),
        ("zoe strasse", 0, None, None),
        ("a, b, c", 0, None, None),
        ("nobody", 0, None, None),
    }
    assert {name for name, *_ in got} == {plain_key(n) for n in patients if n} - {""}
