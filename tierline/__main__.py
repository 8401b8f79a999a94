"""Entry point for ``python -m tierline`` and ``spark-submit``."""

from tierline.cli import main

raise SystemExit(main())
