"""CLI entry point for ``python -m jobtide`` and ``spark-submit jobtide/__main__.py``."""

from jobtide.cli import main

raise SystemExit(main())
