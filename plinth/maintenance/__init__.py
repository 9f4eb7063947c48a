"""Ad hoc table maintenance: backfills, schema migration and cascading deletes."""
