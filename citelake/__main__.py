import sys

from citelake.cli import main

sys.exit(main())
