import hashlib
import json
import zipfile
from urllib.parse import quote_plus

import pytest

from siftline.errors import InvalidInput, ModelNotFound
from siftline.jobs.pack import pack_folders, pack_model, unpack_model
from siftline.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.odd_rows import MODEL_FILES, at


def unpacked(path) -> dict[str, bytes]:
    with zipfile.ZipFile(path) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def test_pack_model_overwrites_archive_with_all_files_and_new_metadata(spark, tmp_path):
    model_dir = tmp_path / "my model"
    archive = tmp_path / "dist" / "model.zip"
    contents = {
        "stages/_SUCCESS": b"",
        "stages/.part.crc": b"\0\1",
        "weights": bytes(range(256)),
    }
    for path, content in {
        archive: b"older",
        "metadata.json": b"older",
        **contents,
    }.items():
        (model_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (model_dir / path).write_bytes(content)

    bundle = pack_model(spark, f"{model_dir}/", str(archive))
    assert (bundle.path, bundle.n_bytes, bundle.manifest.count()) == (
        str(archive),
        archive.stat().st_size,
        4,
    )
    members = unpacked(archive)
    metadata = json.loads(members.pop("my model/metadata.json"))
    assert members == {
        f"my model/{path}": content for path, content in contents.items()
    }
    assert list(metadata) == [
        "model_dir",
        "created_utc",
        "spark_version",
        "java_version",
        "pipeline_type",
    ]
    assert (metadata["model_dir"], metadata["spark_version"]) == (
        str(model_dir),
        spark.version,
    )
    assert json.loads((model_dir / "metadata.json").read_bytes()) == metadata
    assert [path.name for path in archive.parent.iterdir()] == ["model.zip"]


@pytest.mark.parametrize("name", ["nothing", "."])
def test_pack_model_rejects_missing_or_empty_directory(spark, tmp_path, name):
    with pytest.raises(ModelNotFound):
        pack_model(spark, str(tmp_path / name), str(tmp_path / "model.zip"))


def test_unpack_model_rejects_path_traversal(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "model.zip", "w") as archive:
        archive.writestr("model/../../outside", "made up for the test")
    with pytest.raises(InvalidInput):
        unpack_model(spark, str(tmp_path / "model.zip"), str(tmp_path / "unpacked"))
    assert not (tmp_path / "outside").exists()


def test_archive_contents_match_source_files_and_manifest(table, many_tasks, tmp_path):
    files = MODEL_FILES + [
        (f"many/{i % 9}", f"part-{i}", at(0), bytes([i]) * i) for i in range(100)
    ]
    manifest_df = pack_folders(table(SCHEMAS["model_files"], files), str(tmp_path))

    expected = []
    for model_dir in {file[0] for file in files}:
        root, members = model_dir.rpartition("/")[2], unpacked(
            tmp_path / f"{quote_plus(model_dir)}.zip"
        )
        source_files = {
            f"{root}/{path}": content
            for folder, path, _, content in files
            if folder == model_dir
        }
        source_files.pop(f"{root}/metadata.json", None)
        assert (
            json.loads(members.pop(f"{root}/metadata.json"))["model_dir"] == model_dir
        )
        assert members == source_files
        expected.append((model_dir, f"{root}/metadata.json", None, None))
        expected += [
            (model_dir, name, len(data), hashlib.md5(data).hexdigest())
            for name, data in source_files.items()
        ]
    assert_same_rows(manifest_df.drop("archive"), expected)


def test_paths_exceeding_filename_limit_get_distinct_archives(table, tmp_path):
    files = [
        (f"{'модель/' * 20}{name}", "weights", at(0), name.encode()) for name in "ab"
    ]
    pack_folders(table(SCHEMAS["model_files"], files), str(tmp_path))
    members = sorted(sorted(unpacked(path)) for path in tmp_path.iterdir())
    assert members == [[f"{name}/metadata.json", f"{name}/weights"] for name in "ab"]
