import sys

from rxcost.cli import main

sys.exit(main())
