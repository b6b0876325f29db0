"""Pipeline definitions: the ``Books`` datasets and the jobs that persist them."""
