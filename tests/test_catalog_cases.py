"""Hand-derived catalogue cases: block parsing, newest file, observed codes, choice order, text."""

import pytest
from pyspark.sql import functions as F

from crashsift.functions.numeric import as_code
from crashsift.functions.text import clean_text
from crashsift.operators import labels
from crashsift.sources import format_catalog as fc
from crashsift.sources.tables import Release
from tests.builders import write_release

FORMAT24 = """VALUE MAKE24F
12='Ford'
49=' Toyota '
  7='Indented'
-1='Negative'
1-30='Range'
12='Ford Motor'
;
VALUE MANCOLL24F
1='Not a make'
;
VALUE VPICMAKE24F
100='Alpha'
999='Make Unknown'
;
VALUE VPICMODEL24F
2469='Camry'
2217='RAV4'
;
"""

FORMAT23 = """VALUE MAKE23F\r\n12='Old Ford'\r\n;\r\nVALUE VPICMAKE23F\r\n100='Old Alpha'\r\n;\r\n"""


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog_cases"))
    files = [
        dict(FILE_NAME="release_2024/FORMAT24.sas", CONTENT=FORMAT24.encode()),
        dict(FILE_NAME="release_2023/FORMAT23.sas", CONTENT=FORMAT23.encode()),
        dict(FILE_NAME="release_2026/FORMAT26.sas", CONTENT=b"VALUE MAKE26F\n1='Future'\n;\n"),
        dict(FILE_NAME="release_2025/format25.sas", CONTENT=b"VALUE MAKE25F\n1='Lower'\n;\n"),
    ]
    gv = [
        dict(CASEID=1, VEHNO=v, VPICMAKE=m, VPICMODEL=d, YEAR=2024)
        for v, (m, d) in enumerate([(100, 2217), (100, 2469), (555, 7), (999, 1), (None, None), (100, 7)], 1)
    ]
    models = [
        dict(MAKE=20, MODEL=m, LABEL=lab)
        for m, lab in [(1, "i3"), (2, "Z4"), (3, "Unknown (automobile)"), (4, "3-Series"), (5, "Other (automobile)")]
    ]
    write_release(folder, format_text=files, gv=gv, model_labels=models, make_labels=[dict(MAKE=20, LABEL="Bavaria")])
    return Release(spark, folder)


def test_newest_file_is_used(release):
    latest = fc.latest_format_file(release.catalog("format_text")).collect()
    assert [(r["FILE_NAME"], r["YEAR"]) for r in latest] == [("release_2024/FORMAT24.sas", 2024)]


def test_lookup_blocks(release):
    rows = fc.build_lookups(release.catalog("format_text")).collect()
    got = {(r["FORMAT"], r["CODE"]): r["LABEL"] for r in rows}
    assert got == {
        ("make", 12): "Ford Motor",
        ("make", 49): "Toyota",
        ("vpic_make", 100): "Alpha",
        ("vpic_make", 999): "Make Unknown",
        ("vpic_model", 2469): "Camry",
        ("vpic_model", 2217): "RAV4",
    }


def test_crlf_file_parses(release):
    rows = fc.parse_format_files(release.catalog("format_text")).where(F.col("YEAR") == 2023).collect()
    assert {(r["FORMAT"], r["CODE"], r["LABEL"]) for r in rows} == {("MAKE23F", 12, "Old Ford"), ("VPICMAKE23F", 100, "Old Alpha")}


def test_no_qualifying_file_fails(spark, tmp_path):
    folder = write_release(str(tmp_path), format_text=[dict(FILE_NAME="release_2021/format21.sas", CONTENT=b"")])
    with pytest.raises(Exception, match="no format catalogue file"):
        fc.latest_format_file(Release(spark, folder).catalog("format_text")).collect()


def test_makes_and_models_in_data(release):
    lookups = fc.build_lookups(release.catalog("format_text"))
    gv = release.typed("gv")
    makes = [(r["VPICMAKE"], r["LABEL"]) for r in labels.makes_in_data(gv, lookups).orderBy("POSITION").collect()]
    assert makes == [(100, "Alpha"), (555, "Make Code 555")]
    models = [r["LABEL"] for r in labels.models_in_data(gv, lookups, 100).orderBy("POSITION").collect()]
    assert models == ["Camry", "Model Code 7", "RAV4"]


def test_model_options_order(release):
    rows = labels.model_options(release.catalog("model_labels"), 20).orderBy("POSITION").collect()
    assert [r["LABEL"] for r in rows] == ["All Models", "3-Series", "Z4", "i3", "Other (automobile)", "Unknown (automobile)"]
    assert rows[0]["MODEL"] is None and [r["POSITION"] for r in rows] == list(range(1, 7))


def test_clean_text_and_codes(spark):
    # Made-up byte strings: an invalid byte, a truncated sequence and padded blanks.
    df = spark.createDataFrame(
        [(bytearray(b"F\xff "), 12.0), (bytearray(b"\xc3("), float("nan")), (bytearray(b" \t f \n"), None), (None, 9999.0)],
        "B binary, X double",
    )
    rows = df.select(clean_text("B").alias("T"), as_code("X").alias("C")).collect()
    assert [r["T"] for r in rows] == ["F�", "�(", "f", None]
    assert [r["C"] for r in rows] == [12, None, None, 9999]
