"""Entry point for `python -m chaintally`."""

from chaintally.cli import main

raise SystemExit(main())
