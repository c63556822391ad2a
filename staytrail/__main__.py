from staytrail.cli import main

main()
