"""A two-level index from URLs to their records in WARC archives.

Captures are sorted by a reversed-host key, which keeps a site's pages contiguous, and written as
gzip blocks of text lines. Each shard has a sparse directory with one entry per block. A lookup
binary-searches the directory and reads only the matching blocks.
"""

import gzip
import itertools
import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from tailback.llm.rows import map_rows
from tailback.llm.warc import CAPTURE_SCHEMA, CAPTURE_COLUMNS, DEFAULT_URL
from tailback.session import get_parallelism
from tailback.storage.filesystem import Folder
from tailback.storage.scratch import materialize_with_metrics, scratch_scope
from tailback.storage.task_files import TaskFiles

LINES_PER_BLOCK = 512
LINES_PER_SHARD = 4_000_000

_SHARD_MANIFEST = "shards.json"
_URL_PATTERN = (
    r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(?::(?:80|443))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
)


def url_key(url: Column) -> Column:
    """``https://www.Example.com/a?y=2&x=1#top`` as ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www.``, the ports 80 and 443 and the fragment are dropped; any text has a key.
    """
    url = make_valid_utf8(coalesce(nullif(url, lit("")), lit(DEFAULT_URL)))
    authority, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(lower(authority), r"^www\d*\.|:\d+\z", "")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_extract(authority, r":\d+\z", 0),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def build_capture_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index the output of :func:`~tailback.llm.warc.write_archives` in a new shared folder.

    Shards are range-partitioned by key and page id, so a hot host or URL can span multiple shards.
    The index becomes visible once its shard manifest, with one entry per task, is published.
    """
    spark = captures.sparkSession
    index = Folder(spark, folder)
    target = index.path

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows, None)
        if first is None:
            return
        files = TaskFiles()
        shard = uuid4().hex
        directory = []
        with files.create(f"{target}/{shard}.blocks.gz") as stream:
            for lines in itertools.batched(
                itertools.chain([first], rows), lines_per_block
            ):
                block = _compress_block(lines)
                directory.append((lines[0][0], lines[-1][0], stream.tell(), len(block)))
                stream.write(block)
        files.write(f"{target}/{shard}.directory.gz", _compress_block(directory))
        yield directory[0][0], directory[-1][1], shard

    with scratch_scope():
        keyed, metrics = materialize_with_metrics(
            captures.select(url_key(col("url")).alias("key"), *CAPTURE_COLUMNS),
            n=count("*"),
        )
        num_shards = max(
            get_parallelism(spark), math.ceil(metrics["n"] / LINES_PER_SHARD)
        )
        sort_keys = ["key", "page_id"]
        ordered = keyed.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_rows(
            ordered, write_shard, "first string, last string, shard string"
        ).collect()
    temp_manifest = f"{uuid4().hex}.draft"
    index.write_text(temp_manifest, json.dumps(sorted(shards)))
    index.publish(temp_manifest, _SHARD_MANIFEST)


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and location of all captures of each ``url``, deduplicating lookups."""
    keys = urls.select(url_key(col("url")).alias("key")).distinct()
    return _lookup_keys(keys, folder, as_prefix=False)


def find_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Like :func:`find_urls`, but by key ``prefix``; ``com,example,`` matches all subdomains."""
    keys = prefixes.where("prefix IS NOT NULL").select("prefix").distinct()
    return _lookup_keys(keys, folder, as_prefix=True)


def _lookup_keys(keys: DataFrame, folder: str, as_prefix: bool) -> DataFrame:
    """Look up keys with one task per shard, since a single key may match most of the index."""
    spark = keys.sparkSession
    index = Folder(spark, folder)
    source = index.path
    shards = json.loads(index.read_text(_SHARD_MANIFEST))
    shard_ids = {shard: shard_id for shard_id, (_, _, shard) in enumerate(shards)}

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key,) in rows:
            for _, _, shard in _iter_matching_entries(shards, key, as_prefix, last=1):
                yield shard_ids[shard], key

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        files = TaskFiles()
        for shard_id, shard_rows in itertools.groupby(rows, itemgetter(0)):
            lookups = (key for _, key in shard_rows)
            yield from _search_shard(
                files, f"{source}/{shards[shard_id][2]}", lookups, as_prefix
            )

    routed = map_rows(keys, route_to_shards, "shard int, key string")
    by_shard = routed.repartitionById(max(len(shards), 1), "shard")
    return map_rows(
        by_shard.sortWithinPartitions("shard", "key"),
        search,
        f"key string, {CAPTURE_SCHEMA}",
    )


def _search_shard(
    files: TaskFiles, shard_path: str, keys: Iterable[str], as_prefix: bool
) -> Iterator[list]:
    """Yield a shard's matching lines. Keys are sorted, so keys in one block share a single read."""
    directory = _decompress_block(files.read(f"{shard_path}.directory.gz"))
    cached_offset, lines = None, []
    with files.open(f"{shard_path}.blocks.gz") as stream:
        for key in keys:
            for _, _, offset, length in _iter_matching_entries(
                directory, key, as_prefix, last=1
            ):
                if offset != cached_offset:
                    cached_offset, lines = offset, _decompress_block(
                        stream.read_at(length, offset)
                    )
                yield from _iter_matching_entries(lines, key, as_prefix, last=0)


def _iter_matching_entries(
    entries: Sequence[list], key: str, as_prefix: bool, last: int
) -> Iterator[list]:
    """Yield the sorted entries whose key range, ``entry[0]`` to ``entry[last]``, may match."""
    for position in range(
        bisect_left(entries, key, key=itemgetter(last)), len(entries)
    ):
        first_key = entries[position][0]
        if first_key > key and not (as_prefix and first_key.startswith(key)):
            return
        yield entries[position]


def _compress_block(lines: Iterable[Sequence]) -> bytes:
    text = "".join(f"{json.dumps(line)}\n" for line in lines)
    return gzip.compress(text.encode(), compresslevel=6, mtime=0)


def _decompress_block(block: bytes) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(block).splitlines()]
