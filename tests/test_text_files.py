"""Tests for reading, writing and compacting folders of text files."""

import gzip
import random
import re

import pytest

from tablekit.jobs.words import count_folder_words
from tablekit.sources.text import (
    compact_folder,
    read_lines,
    read_lines_with_offsets,
    unpack_files,
)
from tests.support import to_multiset, make_df, listed


def test_word_count_reads_all_files_as_text(spark, tmp_path):
    (tmp_path / "greetings.txt").write_text("hello world\nhello spark")
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "people.json.gz").write_bytes(gzip.compress(b'{"age":10}\n'))
    counts = dict(listed(count_folder_words(spark, str(tmp_path))))
    assert counts == {"hello": 2, "world": 1, "spark": 1, '{"age":10}': 1}


def test_reads_hidden_files_but_skips_marker_files(spark, tmp_path):
    source = tmp_path / "_source"
    target = tmp_path / "target"
    names = [
        "a.txt",
        "_b.txt",
        ".c.log",
        "_d=1.txt",
        "_in/e.txt",
        "deep/er/_f",
        ".in/_g/.h",
    ]
    markers = [
        "_SUCCESS",
        ".z.txt.crc",
        "_draft-1",
        "_temporary/0/_part",
        "deep/_SUCCESS",
    ]
    for name in names + markers:
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_text(f"{name}\r\n")
    assert to_multiset(count_folder_words(spark, str(source))) == to_multiset(
        (name, 1) for name in names
    )
    assert to_multiset(read_lines_with_offsets(spark, str(source))) == to_multiset(
        (n, 0, n) for n in names
    )
    compact_folder(spark, str(source), str(target), 1)
    assert to_multiset(read_lines(spark, str(target))) == to_multiset(zip(names))
    assert listed(read_lines(spark, str(source / "_b.txt"))) == [("_b.txt",)]


@pytest.mark.parametrize("only_lf", [False, True])
@pytest.mark.parametrize(("suffix", "encode"), [("txt", bytes), ("gz", gzip.compress)])
def test_hidden_and_regular_files_are_read_identically(
    spark, tmp_path, suffix, encode, only_lf
):
    lines = []
    for name in ("plain", "_hidden"):
        file = tmp_path / f"{name}.{suffix}"
        file.write_bytes(encode("\ufeffa\r\n\nb\rc\n\ufeffd".encode()))
        lines.append(listed(read_lines(spark, str(file), only_lf)))
    assert lines[0] == lines[1]


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 10_000])
def test_offsets_are_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    rng = random.Random(6)
    folder = tmp_path / "with space %41"
    (folder / "nested").mkdir(parents=True)
    expected = []
    for index in range(12):
        name = f"nested/{index}" if index % 2 else f"file {index}%20.txt"
        data = "".join(rng.choices("ab\r\n\N{SNOWMAN}\x0c", k=index * 4)).encode()
        (folder / name).write_bytes(data)
        for match in re.finditer(rb"[^\r\n]*(\r\n|\r|\n)|[^\r\n]+", data):
            expected.append((name, match.start(), match[0].rstrip(b"\r\n").decode()))
    assert to_multiset(
        read_lines_with_offsets(spark, str(folder), range_bytes)
    ) == to_multiset(expected)


def test_reads_full_line_spanning_multiple_splits(spark, tmp_path):
    (tmp_path / "long").write_text("x" * 300_000 + "\nend")
    lines_df = read_lines_with_offsets(spark, str(tmp_path), range_bytes=50_000)
    assert to_multiset(lines_df) == to_multiset(
        [("long", 0, "x" * 300_000), ("long", 300_001, "end")]
    )


def test_reads_offsets_from_single_file(spark, tmp_path):
    for name in ("wanted.txt", "other.txt"):
        (tmp_path / name).write_text("a b\nc")
    lines_df = read_lines_with_offsets(spark, str(tmp_path / "wanted.txt"))
    assert to_multiset(lines_df) == to_multiset(
        [("wanted.txt", 0, "a b"), ("wanted.txt", 4, "c")]
    )


def test_unpack_files_preserves_bytes_and_does_not_overwrite(spark, tmp_path):
    files_df = make_df(
        spark, [(1, "a\r\n\N{SNOWMAN}"), (-2, "")], "file_id long, content string"
    )
    folder = tmp_path / "files"
    unpack_files(files_df, str(folder))
    contents = {file.name: file.read_bytes().decode() for file in folder.iterdir()}
    assert contents == {"1.txt": "a\r\n\N{SNOWMAN}", "-2.txt": ""}
    with pytest.raises(FileExistsError):
        unpack_files(files_df, str(folder))


@pytest.mark.parametrize("max_files", [1, 3])
def test_compaction_preserves_lines_and_respects_max_files(spark, tmp_path, max_files):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    for index in range(30):
        (source / f"{index}.txt").write_bytes(f"line {index}\r\n\n  \rlast".encode())
    compact_folder(spark, str(source), str(target), max_files)
    parts = [file.read_bytes() for file in target.glob("part-*")]
    assert len(parts) <= max_files
    assert all(part.endswith(b"\n") and b"\r" not in part for part in parts)
    assert to_multiset(read_lines(spark, str(target))) == to_multiset(
        read_lines(spark, str(source))
    )


def test_compaction_balances_output_sizes_for_skewed_input(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    for index, line_count in enumerate([9000] + [10] * 30):
        (source / f"{index}.txt").write_text("the same line\n" * line_count)
    compact_folder(spark, str(source), str(target), 3)
    sizes = [file.stat().st_size for file in target.glob("part-*")]
    assert len(sizes) == 3 and max(sizes) < 0.35 * sum(sizes)
    assert to_multiset(read_lines(spark, str(target))) == {("the same line",): 9300}
