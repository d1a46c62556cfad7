"""Writers: catalog tables in every save mode, raw CSV batches, bulk appends."""
