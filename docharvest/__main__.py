import sys

from docharvest.cli import main

sys.exit(main())
