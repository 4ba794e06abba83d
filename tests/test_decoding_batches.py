"""Tests that the batch size for decoding landed files is bounded regardless of backlog size."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, when

from lotcast.plans.weather.files import weather_files_merge
from lotcast.sources import landing
from lotcast.streaming.weather_files import weather_files_stream
from tests.helpers import parse_ts, deliver

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("job", [weather_files_stream, weather_files_merge])
def test_decoding_limits_arrow_batch_size(spark, tmp_path, out_dir, job):
    # Synthetic 200 kB files with one reading each.
    content = f"지점,일시,비고\n108,2024-03-04 10:00,{'x' * 200_000}\n".encode("cp949")
    files = [
        {
            "file_path": f"weather/weather_{i}.csv",
            "landed_at": parse_ts("2024-03-05"),
            "file_bytes": content,
        }
        for i in range(30)
    ]
    original_decode = landing._decoded
    original_setting = spark.conf.get(MAX_BATCH_BYTES_KEY)
    max_batch_bytes = 2 * landing.DECODED_BYTES

    @arrow_udf("boolean")
    def is_batch_within_limit(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes < max_batch_bytes] * len(batch))

    def decode_if_within_limit(file_bytes, encodings):
        return when(
            is_batch_within_limit(file_bytes), original_decode(file_bytes, encodings)
        )

    with patch.object(landing, "_decoded", decode_if_within_limit):
        result_df = job(spark, deliver(tmp_path, landed_files=files), out_dir)
    assert result_df.count() == (1 if job is weather_files_stream else 30)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_setting
