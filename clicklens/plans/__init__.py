"""Report entry points over a warehouse folder, and the saving jobs."""
