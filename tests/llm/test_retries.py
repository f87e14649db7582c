"""Tests that results are unchanged when tasks fail partway through and are retried."""

from pyspark import TaskContext

from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows
from tests.test_retries import inject_task_failure
from txnscore.llm import queries, token_files
from txnscore.llm.packing import tokenize_into_pieces, pack
from txnscore.llm.repeats import remove_repeats

ROWS = [
    (doc_id, f"{random_text(doc_id, 1 + doc_id)} {random_text(doc_id % 5, 20)}")
    for doc_id in range(40)
]


def test_partially_written_token_files_are_ignored(spark, tmp_path, monkeypatch):
    def write_and_read(dir_name: str):
        args = (
            documents(spark, ROWS),
            str(tmp_path / dir_name),
            queries.tokenizer_path(),
            0,
        )
        token_files.write_token_files(*args, sequence_length=16, batch_sequences=2)
        return token_files.read_documents(spark, str(tmp_path / dir_name))

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    expected_df = write_and_read("calm")
    original_write = token_files._write_file
    monkeypatch.setattr(
        token_files,
        "_write_file",
        lambda batches, folder: original_write(fail_once(batches), folder),
    )

    assert_same_rows(write_and_read("troubled"), expected_df)
    assert len(list(tmp_path.glob("troubled/*.arrows"))) == 2 * len(
        list(tmp_path.glob("calm/*.arrows"))
    )


def test_results_are_unchanged_when_retry_reorders_rows(spark):
    docs_df = documents(spark, ROWS)
    pieces_df = tokenize_into_pieces(docs_df, queries.tokenizer_path(), 2, 64)

    assert_same_rows(pack(inject_task_failure(pieces_df), 64), pack(pieces_df, 64))
    assert sorted(remove_repeats(inject_task_failure(docs_df), 40).collect()) == sorted(
        remove_repeats(docs_df, 40).collect()
    )
