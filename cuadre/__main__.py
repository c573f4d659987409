"""Entry point for ``python -m cuadre`` and ``spark-submit``."""

import sys

from cuadre.cli import main

if __name__ == "__main__":
    sys.exit(main())
