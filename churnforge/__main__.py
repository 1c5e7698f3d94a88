import sys

from churnforge.cli import main

sys.exit(main())
