"""Files per script: any id and text comes back exactly, and the driver moves no file."""

from __future__ import annotations

import tempfile
from pathlib import Path

from rulebook.sinks import files


def test_any_id_and_text_comes_back(spark):
    texts = {"a/b.sql": "x\n", "a%2Fb.sql": "y", ".": "", "_x": "\r\n", "": "no id", "脚本 '1'=*": "﻿脚本\n\n", "脚" * 80: "long", None: "null id"}
    root = tempfile.mkdtemp()
    scripts = spark.createDataFrame(list(texts.items()), "script_id string, text string")
    folder = files.write_scripts_as_files(scripts, root)
    assert {r.script_id: r.text for r in files.read_scripts_from_files(spark, root).collect()} == texts
    # One plain file per script in a bounded number of folders, not a folder for each.
    assert len([p for p in Path(folder).rglob("*") if p.is_file()]) == len(texts)
    files.write_scripts_as_files(scripts.where("script_id = '.'"), root)
    assert [tuple(r) for r in files.read_scripts_from_files(spark, root).collect()] == [(".", "")]


def test_many_scripts_share_folders(spark):
    scripts = spark.range(600).selectExpr("cast(id as string) AS script_id", "'x' AS text")
    folder = files.write_scripts_as_files(scripts, tempfile.mkdtemp())
    assert len([p for p in Path(folder).rglob("*") if p.is_dir()]) <= files.FOLDERS


def test_workbooks_share_folders_and_come_back(spark):
    books = spark.range(600).selectExpr("cast(id as string) AS script_id", "concat('\"a\"\n', id) AS csv")
    root = tempfile.mkdtemp()
    folder = files.write_catalog_workbooks(books, root)
    assert len([p for p in Path(folder).rglob("*") if p.is_dir()]) <= files.FOLDERS
    assert sorted(files.read_catalog_workbooks(spark, root).collect()) == sorted(books.collect())
