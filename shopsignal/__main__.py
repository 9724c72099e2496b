"""Entry point for `python -m shopsignal` and `spark-submit`."""

import sys

from shopsignal.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
