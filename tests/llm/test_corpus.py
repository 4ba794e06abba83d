import pytest

from lotcast.llm.corpus import read_table, text_job

READING = "spark.sql.parquet.columnarReaderBatchSize"
PYTHON = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_text_job_respects_explicit_batch_size_and_restores_conf_on_failure(
    spark, tiny_dir
):
    @text_job
    def failing_job(session):
        raise RuntimeError(
            f"{session.conf.get(READING)} and {session.conf.get(PYTHON)}"
        )

    session = spark.newSession()
    session.conf.set(PYTHON, "1m")
    original_conf = session.conf.getAll
    read_table(session, tiny_dir, "documents")
    with pytest.raises(RuntimeError, match="256 and 1m"):
        failing_job(session)
    assert session.conf.getAll == original_conf
