"""Operators ship their own code, so workers need not have the package."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# The package is found by an import hook that only this process has, not by a path that workers would inherit.
RUN = """
import importlib.util, sys, tempfile
spec = importlib.util.spec_from_file_location("millrace", {root!r} + "/millrace/__init__.py", submodule_search_locations=[{root!r} + "/millrace"])
sys.modules["millrace"] = package = importlib.util.module_from_spec(spec)
spec.loader.exec_module(package)
from millrace.session import build_session
spark = build_session("local[2]", **{{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": tempfile.mkdtemp()}})
import os
folder = os.environ["TOKENIZER_DIR"]
docs = spark.createDataFrame([(1, "Licensed under the MIT License. " * 9, "a"), (2, "some words " * 20, "b")], "doc_id long, text string, source string")
from millrace.llm import {module} as module
assert ({call}).count() > 0
print("well")
"""
CALLS = {
    "byte_bpe": "module.encode_texts(docs, folder + '/byte_bpe_50k.tiktoken')",
    "license_scan": "module.find_licenses(docs)",
    "token_files": "(path := tempfile.mkdtemp() + '/t', module.write_token_files(docs, folder + '/word_bpe_49k.json', path, 2), "
                   "module.read_token_files(spark, path))[-1]",
    "repeated_passages": "module.remove_repeated_passages(docs)",
    "conversation_repair": "module.repair_conversations(docs.selectExpr('doc_id conv_id', '1 turn', 'source role', 'text'))",
}


@pytest.mark.parametrize("module", CALLS)
def test_workers_need_no_package(module, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", RUN.format(root=ROOT, module=module, call=CALLS[module])], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith("well"), run.stderr[-2000:]
