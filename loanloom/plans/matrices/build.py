"""Jobs that build feature matrices from source tables and write them to storage."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import matrix
from loanloom.features.catalog import Catalog
from loanloom.features.staged import StagedMatrix
from loanloom.sources.folder import SourceDir, Sources
from loanloom.storage import files
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import materialize

_FULL_MATRIX = "matrix_full"
_CATALOG = "matrix_full_catalog.json"


def feature_matrix_compact(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Write the compact matrix as a training table and a scoring table.

    ``matrix_compact`` has one column per feature. The returned DataFrame has one array per block.
    """
    blocks = matrix.build_compact_blocks(Sources(spark, source_dir))
    folder = f"{resolve_output_folder(spark, output_dir)}/matrix_compact"
    return matrix.pack_by_block(
        matrix.write_matrix(matrix.join_blocks(blocks), folder), blocks
    )


def feature_matrix_full(
    spark: SparkSession, source_dir: SourceDir, output_dir: str | None = None
) -> DataFrame:
    """Write the full matrix as training and scoring tables, with its category level catalog.

    ``matrix_full`` has one column per feature. The returned DataFrame has one array per block,
    excluding indicator and share columns. Jobs that train on the full matrix can use
    ``output_dir`` as their source folder to skip the build.
    """
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)
    catalog = matrix.fit_catalog(sources)
    blocks = matrix.build_full_blocks(sources, catalog)
    matrix_df = matrix.write_matrix(
        matrix.join_blocks(blocks), f"{folder}/{_FULL_MATRIX}"
    )
    catalog.save(spark, f"{folder}/{_CATALOG}")
    return matrix.pack_by_block(matrix_df, blocks, without=catalog.names)


def load_full_matrix_rows(
    spark: SparkSession, source_dir: SourceDir, *, stored: bool = False
) -> DataFrame:
    """Return only the DataFrame from :func:`load_full_matrix`."""
    return load_full_matrix(spark, source_dir, stored=stored).rows


def load_full_matrix(
    spark: SparkSession, source_dir: SourceDir, *, stored: bool = False
) -> matrix.FullMatrix:
    """Load the flat full matrix from ``source_dir``, or build it from the source tables if absent.

    Set ``stored`` to materialize a newly built matrix that will be read more than once.
    """
    sources = Sources(spark, source_dir)
    # The catalog is written last, so it also serves as the matrix's completion marker.
    if files.exists(spark, catalog_file := f"{sources.folder}/{_CATALOG}"):
        fingerprint = sources.identity([_FULL_MATRIX])
        catalog = Catalog.load(spark, catalog_file)
        matrix_df = matrix.read_matrix(spark, f"{sources.folder}/{_FULL_MATRIX}")
        return matrix.FullMatrix(matrix_df, catalog, fingerprint)
    fingerprint = sources.identity()
    catalog = matrix.fit_catalog(sources)
    matrix_df = matrix.join_blocks(matrix.build_full_blocks(sources, catalog))
    return matrix.FullMatrix(
        materialize(matrix_df) if stored else matrix_df, catalog, fingerprint
    )


def feature_matrix_staged_restart(
    spark: SparkSession,
    source_dir: SourceDir,
    output_dir: str | None = None,
    *,
    stop_after: int = 3,
) -> DataFrame:
    """Build the full matrix in stages over two runs, and report each stage's run and shape.

    The first run stops after ``stop_after`` stages. The second builds the remaining stages using
    only the state persisted in the folder, exactly as it would after a crash.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stages"
    StagedMatrix(sources, folder).build(stop_after)
    resumed_matrix = StagedMatrix(sources, folder)
    resumed_matrix.build()
    return resumed_matrix.shapes()


def feature_name_catalog(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """List the full matrix's indicator and share columns with the category level each encodes."""
    return matrix.fit_catalog(Sources(spark, source_dir)).to_table(spark)
