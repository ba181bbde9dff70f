"""Column expressions that derive image keys from the file layout.

An image collection is laid out as::

    tags/<d>/tags<d-1><N>.txt     tags of image N of directory d
    ht_descriptors/ht<d>.txt      line N is the feature vector of image N
    exif/<d>/exif<d-1><N>.txt     EXIF dump; replacing every "exif" by "tags"
                                  gives the image's tag file

Image identity lives only in these paths, so the keys are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_DIR = r"^tags/([^/]+)/"
_TAG_NAME = r"^tags/[^/]+/([^/]*)$"
_DESCRIPTOR_FILE = r"^([A-Za-z]+)_descriptors/([A-Za-z]+)([0-9]+)\.txt$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_shard(path: Column | str) -> Column:
    """The integer directory number d of ``tags/<d>/...``, or null."""
    return F.regexp_extract(_col(path), _TAG_DIR, 1).try_cast("int")


def tag_item_number(path: Column | str) -> Column:
    """The image number N of ``tags/<d>/tags<d-1><N>.txt``, or null.

    The file name must be exactly ``tags``, the decimal of ``d - 1``, one or more
    digits and ``.txt``; any other name (``_old`` suffixes, upper case, the
    prefix of the wrong directory) gives null.  N = 0 is returned as 0.
    """
    p = _col(path)
    shard = tag_shard(p)
    name = F.regexp_extract(p, _TAG_NAME, 1)
    prefix = F.concat(F.lit("tags"), (shard - 1).cast("string"))
    rest = F.substring(name, F.length(prefix) + 1, 1 << 30)
    digits = F.regexp_extract(rest, r"^([0-9]+)\.txt$", 1)
    ok = shard.isNotNull() & name.startswith(prefix) & (digits != "")
    return F.when(ok, digits.try_cast("int"))


def tag_directory(path: Column | str) -> Column:
    """Directory name of a tag file: the part between ``tags/`` and the last ``/``."""
    return F.regexp_extract(_col(path), r"^tags/(.*)/[^/]*$", 1)


def companion_tag_path(path: Column | str) -> Column:
    """Tag file path of an EXIF dump: every ``exif`` replaced by ``tags``."""
    return F.replace(_col(path), F.lit("exif"), F.lit("tags"))


def descriptor_kind(file: Column | str) -> Column:
    """Kind (``ht``, ``eh``, ...) of ``<kind>_descriptors/<kind><d>.txt``, or null."""
    f = _col(file)
    k1 = F.regexp_extract(f, _DESCRIPTOR_FILE, 1)
    k2 = F.regexp_extract(f, _DESCRIPTOR_FILE, 2)
    return F.when((k1 != "") & (k1 == k2), k1)


def descriptor_shard(file: Column | str) -> Column:
    """Directory number d of ``<kind>_descriptors/<kind><d>.txt``, or null."""
    f = _col(file)
    return F.when(
        descriptor_kind(f).isNotNull(),
        F.regexp_extract(f, _DESCRIPTOR_FILE, 3).try_cast("int"),
    )


def descriptor_file(kind: str, shard: Column | str) -> Column:
    """File name of the descriptor file of ``kind`` for directory ``shard``."""
    return F.concat(
        F.lit(f"{kind}_descriptors/{kind}"), _col(shard).cast("string"), F.lit(".txt")
    )


def _image_key(path: Column | str, folder: str, group: int) -> Column:
    return F.regexp_extract(_col(path), rf"^{folder}/([1-9][0-9]*)/{folder}([0-9]+)\.txt\z", group)


def image_shard(path: Column | str, folder: str) -> Column:
    """d of ``<folder>/<d>/<folder><d-1><N>.txt``, or null for other paths."""
    return F.when(image_number(path, folder).isNotNull(), _image_key(path, folder, 1).try_cast("int"))


def image_number(path: Column | str, folder: str) -> Column:
    """N of ``<folder>/<d>/<folder><d-1><N>.txt``, or null for other paths."""
    before = (_image_key(path, folder, 1).try_cast("int") - 1).cast("string")
    digits = _image_key(path, folder, 2)
    return F.when(digits.startswith(before), F.substring(digits, F.length(before) + 1, F.length(digits)).try_cast("bigint"))
