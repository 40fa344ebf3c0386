"""File-level sources and sinks on small made-up inputs."""

import json
import os
from ledgerline.sources.inventory import list_files


def test_list_files_recurses_and_names_folders(spark, scratch):
    for folder in ("2024-01-01-00.csv", "2024-01-01-01.csv"):
        os.makedirs(os.path.join(scratch, "tree", folder))
        with open(os.path.join(scratch, "tree", folder, "part-0.csv"), "w") as f:
            f.write("a\n1\n")
    with open(os.path.join(scratch, "tree", "notes.txt"), "w") as f:
        f.write("x")
    got = sorted(r.folder for r in list_files(spark, os.path.join(scratch, "tree")).collect())
    assert got == ["2024-01-01-00.csv", "2024-01-01-01.csv"]
