import sys

from skystrata.cli import main

sys.exit(main())
