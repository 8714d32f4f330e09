"""Tests for listing, copying and deleting landed files. All file contents, including malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from feedworks.sources.buckets import Bucket, WorkingBucket
from tests.support import to_row_multiset, write_files, rows

FILES = {
    "in/1/a.json": b'{"city": "loses"}',
    "in/2/a.json": b'{"city": "wins"}\njunk\n',
    "in/2/_empty.json": b"",
    "inbox/B.JSON": b"\x00\xff",
    "in/run.log": b"log",
    "hold/c.json": b"{}",
}


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def make_working_bucket(spark, files):
    return WorkingBucket(spark).put(
        spark.createDataFrame(list(files.items()), "object_key string, content binary")
    )


def contents(bucket):
    return dict(
        bucket.fetch(bucket.listing().select("object_key"))
        .select("object_key", "content")
        .collect()
    )


@pytest.mark.parametrize("entries_per_task", [1, 1000])
@pytest.mark.parametrize("prefix", ["", "in", "in/2/a", "nothing/"])
def test_listing_returns_all_files_under_prefix(
    spark, tmp_path, prefix, entries_per_task
):
    listing_df = Bucket(spark, write_files(tmp_path, FILES)).listing(
        prefix, entries_per_task
    )
    expected = [
        (key, len(content)) for key, content in FILES.items() if key.startswith(prefix)
    ]
    assert rows(listing_df.select("object_key", "size_bytes")) == to_row_multiset(
        *expected
    )


def test_working_bucket_stores_arbitrary_keys_under_its_root(spark):
    keys = [
        "a",
        "a/b",
        "a/b/c",
        "a/",
        "",
        "/",
        "../../out",
        "x//y",
        "_h",
        "é:\0",
        "~/61~",
        "n" * 900,
        "z.gz",
    ]
    files = {key: key.encode() for key in keys}
    bucket = make_working_bucket(spark, files)
    assert contents(bucket) == files
    assert len(read_files(Path(bucket.uri.removeprefix("file:")))) == len(files)


def test_listing_missing_bucket_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        Bucket(spark, str(tmp_path / "mistyped")).listing()


def test_listing_paginates_flat_folder_or_uses_inventory(spark, tmp_path):
    listing_df = Bucket(
        spark, write_files(tmp_path, dict.fromkeys(map(str, range(2500)), b""))
    ).listing()
    assert listing_df.distinct().count() == 2500
    assert (
        Bucket(spark, str(tmp_path / "not listed"), inventory=listing_df)
        .listing("249")
        .count()
        == 11
    )
