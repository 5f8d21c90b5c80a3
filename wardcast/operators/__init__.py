"""DataFrame-to-DataFrame operators, independent of storage paths. ``wardcast.plans`` composes them into jobs."""
