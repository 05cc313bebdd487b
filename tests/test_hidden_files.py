import gzip

from taktline.sources.folder import Folder
from taktline.sources.staging import read_hidden_lines
from tests.support import rows_of


def test_hidden_files_are_read_in_place(spark, tmp_path):
    hidden_names = (
        "_resent/a.csv",
        "_a.csv",
        "_A.csv",
        ".b",
        "_x/.é 5%+[1]{2}*#?.csv ",
        "_c.csv.gz",
    )
    staged_names = [f"task_log/{name}" for name in hidden_names]
    partial_upload = "task_log/_d.csv._COPYING_"

    def write_staged_files(content: bytes) -> None:
        for name in (*staged_names, partial_upload):
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )

    write_staged_files(b"old\n")
    lines_df = read_hidden_lines(
        Folder(spark, str(tmp_path)), [*staged_names, partial_upload]
    )
    # If the reader had copied the files, it would still return the old line after this overwrite.
    write_staged_files(b"new\n")
    assert rows_of(lines_df, "staged_name", "line_text") == sorted(
        (name, "new") for name in staged_names
    )
