"""End-to-end test of the corpus CLI, chaining each command's output into the next."""

import shlex

from tests.llm.corpus import numbered, prose
from tillbook.cli.main import build_parser
from tillbook.llm.cli import COMMANDS
from tillbook.llm.records import RecordSet


def test_cli_builds_shards_sequences_and_records_from_documents(
    spark, tmp_path, vocabulary
):
    def run_command(command):
        argv = shlex.split(command.replace("~", str(tmp_path)))
        args = build_parser(COMMANDS).parse_args(argv)
        args.action(spark, args)
        return args.target

    def run_and_collect(command):
        return spark.read.parquet(run_command(command)).collect()

    # The token and URL are fake test values.
    text_with_secret = f"{prose(2)}\nUse token=abcdefgh123 here."
    numbered(prose(1), prose(1), text_with_secret, "too short").write.parquet(
        f"{tmp_path}/raw"
    )
    spark.sql("SELECT 0 AS doc_id, 0 AS toxic").write.parquet(f"{tmp_path}/labels")
    spark.sql("SELECT 'http://a.test/x' AS url, '' AS html").write.parquet(
        f"{tmp_path}/pages"
    )
    (tmp_path / "rules.json").write_text('[["block", "test", "/x"]]')
    tokenizer_args = f"--tokenizer {vocabulary.path} --end-id 2"

    assert (
        run_and_collect("filter-urls ~/pages ~/judged --rules ~/rules.json")[0].verdict
        == "block"
    )
    assert len(run_and_collect("clean-lines ~/raw ~/clean")) == 3
    assert len(run_and_collect("drop-toxic ~/clean ~/harmless ~/labels")) == 3
    assert len(run_and_collect("deduplicate ~/harmless ~/unique")) == 2
    run_command("fingerprint ~/unique ~/trees")
    run_command("mask-secrets ~/unique ~/masked")
    [edit] = run_and_collect("fingerprint ~/masked ~/edits --since ~/trees")
    assert (edit.doc_id, edit.added) == (2, [4])
    assert len(run_and_collect("mix ~/masked ~/mixed --weight web=1 --words 1000")) == 6
    assert {row.shard for row in run_and_collect("shard ~/mixed ~/shards")} == {"b"}
    assert len(run_and_collect(f"pack ~/mixed ~/sequences {tokenizer_args}")) == 1
    assert (
        RecordSet(
            spark, run_command(f"write-records ~/mixed ~/records {tokenizer_args}")
        )
        .read()
        .count()
        == 6
    )
