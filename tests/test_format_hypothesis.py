"""Generated format files: the Spark parser equals a line-by-line model of the parsing rules."""

import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashsift.sources.format_catalog import parse_format_files
from crashsift.sources.tables import Release
from tests.builders import write_release

LABEL_TEXT = st.text(alphabet="abcXYZ 019-()'.=", min_size=0, max_size=8)


@st.composite
def entry_lines(draw):
    kind = draw(st.sampled_from(["entry", "entry", "entry", "indent", "negative", "range", "char", "blank", "end", "other"]))
    code = draw(st.integers(0, 40))
    label = draw(LABEL_TEXT)
    return {
        "entry": f"{code}='{label}'",
        "indent": f"  {code}='{label}'",
        "negative": f"-{code}='{label}'",
        "range": f"{code}-{code + 5}='{label}'",
        "char": f"'X'='{label}'",
        "blank": "",
        "end": ";",
        "other": f"VALUEX {label}",
    }[kind]


@st.composite
def format_files(draw):
    lines = [draw(st.sampled_from(["/* format catalogue */", "PROC FORMAT;", ""]))]
    for _ in range(draw(st.integers(1, 4))):
        name = draw(st.sampled_from(["MAKE24F", "VPICMAKE24F", "GAD24F", "MAKE24F "]))
        lines.append(f"VALUE {name}")
        lines += draw(st.lists(entry_lines(), max_size=8))
    ending = draw(st.sampled_from(["\n", "\r\n"]))
    return ending.join(lines) + ending


def model(text: str) -> dict:
    """The rules, line by line: blocks start at 'VALUE ' lines; later lines win."""
    out, name = {}, None
    for line in text.split("\n"):
        if line.startswith("VALUE "):
            name = line[len("VALUE "):].strip()
        elif name is not None:
            m = re.match(r"^([0-9]+)='(.+)'", line, re.S)
            if m:
                out[(name, int(m.group(1)))] = m.group(2).strip()
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(texts=st.lists(format_files(), min_size=1, max_size=3))
def test_parser_matches_rules(spark, texts):
    files = [dict(FILE_NAME=f"release_{2020 + i}/FORMAT{20 + i}.sas", CONTENT=t.encode()) for i, t in enumerate(texts)]
    folder = write_release(tempfile.mkdtemp(prefix="crashsift-fmt-"), format_text=files)
    rows = parse_format_files(Release(spark, folder).catalog("format_text")).collect()
    got = {(r["FILE_NAME"], r["FORMAT"], r["CODE"]): r["LABEL"] for r in rows}
    expected = {
        (f["FILE_NAME"], name, code): label for f, t in zip(files, texts) for (name, code), label in model(t).items()
    }
    assert got == expected
    assert len(rows) == len(got)
