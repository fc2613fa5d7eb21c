"""Writers for the store, the point log and file exports. All writes are idempotent."""
