import os

import pyarrow as pa

from quoteworks.llm.text_arrays import parts


def resident_mb():
    with open("/proc/self/statm") as figures:
        return int(figures.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_memory_of_finished_texts_goes_back_to_the_system():
    pa.default_memory_pool().release_unused()
    before = resident_mb()
    finished = [pa.array(["y" * 500] * 1000) for _ in range(400)]
    assert resident_mb() > before + 150
    for _ in parts(iter([pa.RecordBatch.from_arrays([pa.array(["a"])], ["text"])])):
        finished.clear()
    assert resident_mb() < before + 50
