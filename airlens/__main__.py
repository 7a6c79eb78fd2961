"""CLI entry point for ``python -m airlens`` and ``spark-submit``."""

from airlens.cli import main

raise SystemExit(main())
