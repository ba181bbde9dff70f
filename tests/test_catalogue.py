"""The image catalogue, its quarantine, and tables replaced in one step."""

from __future__ import annotations

import pytest

from cotally.operators.catalogue import image_catalogue, image_quarantine

FILES = "path string, text string"
TAGS = [
    ("tags/1/tags00.txt", "zero\r\n"),
    ("tags/2/tags10003.txt", "sky\r\n sea \r\n"),
    ("tags/2/tags103.txt", "taken"),
    ("tags/2/tags12.txt", ""),
    ("tags/2/tags20004.txt", "wrong directory"),
    ("tags/2/Tags10005.TXT", "upper case"),
    ("tags/02/tags10006.txt", "padded directory"),
]
DUMPS = [("exif/2/exif1003.txt", "-Make\nOrvalen\n-Make\nOrvalen\n"), ("exif/2/exif17.txt", "\n"), ("exif/2/dump.txt", "-Make\nX\n")]
LINES = [
    ("ht_descriptors/ht2.txt", 3, "0.5 1"),
    ("eh_descriptors/eh2.txt", 3, " "),
    ("eh_descriptors/eh2.txt", 9, "2"),
    ("ht_descriptors/ht2.txt", 8, "1 n/a"),
    ("xx_descriptors/xx2.txt", 5, "1 2"),
]


@pytest.fixture()
def sources(spark):
    lines = spark.createDataFrame(LINES, "file string, line_no int, line string")
    return spark.createDataFrame(TAGS, FILES), spark.createDataFrame(DUMPS, FILES), lines


def test_no_image_is_lost(sources):
    make = {"name": "-Make", "value": "Orvalen"}
    rows = {(r.shard, r.number): r.asDict(recursive=True) for r in image_catalogue(*sources).collect()}
    found = {key: [row[name] for name in ("tags", "attributes", "ht", "eh")] for key, row in rows.items()}
    assert found == {
        (1, 0): [["zero"], None, None, None],
        (2, 2): [[], None, None, None],
        (2, 3): [["sky", "sea"], [make, make], [0.5, 1.0], None],
        (2, 7): [None, [], None, None],
        (2, 9): [None, None, None, [2.0]],
    }


def test_what_is_left_out_has_a_reason(sources):
    found = {(r.path, r.line_no): r.reason for r in image_quarantine(*sources).collect()}
    assert found == {
        ("tags/2/tags103.txt", None): "image_taken",
        ("tags/2/tags20004.txt", None): "names_no_image",
        ("tags/2/Tags10005.TXT", None): "names_no_image",
        ("tags/02/tags10006.txt", None): "names_no_image",
        ("exif/2/dump.txt", None): "names_no_image",
        ("ht_descriptors/ht2.txt", 8): "not_numeric",
    }
