"""Run ``python -m arrears`` (see :mod:`arrears.cli`)."""

from arrears.cli import main

if __name__ == "__main__":
    main()
